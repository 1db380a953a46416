import random
from collections import Counter

import corpus_pipeline


def test_mix_takes_whole_texts(spark, table):
    rows = [(i, f"start{i}\n" + "word  " * 997 + f"end{i}", "abc"[i % 3]) for i in range(30)]
    rows += [(None, "no id\n" + "word " * 50 + str(i), "a") for i in range(9)]
    mixed = corpus_pipeline.mix(spark, table([*rows, (99, None), (98, " ")]), "").collect()
    texts = {text: source for _, text, source in rows}
    assert all(r["text"] in texts for r in mixed)
    assert max(Counter(r["text"] for r in mixed).values()) <= 3
    words = Counter()
    for r in mixed:
        words[r["source"]] += len(r["text"].split())
    total = sum(len(text.split()) for text in texts)
    for source, weight in zip("abc", (1, 2, 3), strict=True):
        assert abs(words[source] - total * weight / 6) <= 2 * 999


def test_one_near_copy_stays_whatever_the_ids(spark, table):
    first, second, third = ("one two three four five", "six seven eight nine ten", "sun moon tide stone river")
    rows = [
        (None, first), (None, first + " "), (None, second), (None, second + " "), (7, third), (7, third + " "),
        (5, "red green blue black white"), (4, "red green blue black white "), (None, "red green blue  black white"),
    ]
    left = corpus_pipeline.keep_unlike(spark, table(rows), "").collect()
    assert sorted(r["text"].split()[0] for r in left) == ["one", "red", "six", "sun"]
    assert [r["doc_id"] for r in left if r["text"].startswith("red")] == [4]


def test_all_stages_keep_columns_whose_names_clash(spark, workdir, tokenizers):
    rng = random.Random(2)

    def prose():
        return " ".join(rng.choice(["river", "stone", "quiet", "house"]) + str(rng.randrange(300)) for _ in range(70))

    texts = [prose() if i % 3 else prose().replace(" ", "### ") for i in range(300)]
    docs = spark.createDataFrame(
        [(i, t, "web", *"vwxyz") for i, t in enumerate([*texts, *texts[:60], None, ""])],
        "doc_id long, text string, source string, score string, _document string, _times string, _stays string, row string",
    )
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    labels.write.parquet(f"{workdir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, workdir)
        assert left.columns == docs.columns
        assert left.where("score = 'v' AND _document = 'w' AND _times = 'x' AND _stays = 'y' AND row = 'z'").count() == left.count()
        path = f"{workdir}/{stage.__name__}"
        left.write.parquet(path)
        docs = spark.read.parquet(path)
    kept = {r["doc_id"] for r in docs.collect()}
    good = {i for i in range(300) if i % 3}
    assert len(kept & good) > 190 and len(kept - good) < 5
    packed = corpus_pipeline.pack(spark, docs, workdir).collect()
    assert len({(r["sequence_id"], r["doc_id"], r["piece"]) for r in packed}) == len(packed) >= docs.count()


def test_no_documents_give_no_pieces(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
