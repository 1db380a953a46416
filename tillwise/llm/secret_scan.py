"""Finding credentials in documents, and linking the parts of split ones.

Some secrets show by their own form: assignments to a password or token, access key ids, long
hexadecimal strings. Others are weak: a random-looking key, a user name or an address says
little alone, but together they are a login. Weak parts are reported only if a part that
completes them begins or ends within a scope of characters of them, found by an interval join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import whole_text
from tillwise.session import checkpoint_dir

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Strong kinds, in the order in which spans of equal start are listed. A greedy run of one
# character class is long enough exactly if the same run matches with the length in the pattern.
STRONG = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
WEAK = {
    "key": r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "user": r"""(?i)(?:\b|(?<=_))(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "endpoint": r"""\b[a-z]{2,10}://[^\x20\x09-\x0D"'<>]{4,}""",
}
# What completes each weak kind.
COMPLETED_BY = {
    "key": ("access", "user", "endpoint"), "user": ("assign", "key"), "endpoint": ("assign", "key"),
}
KINDS = [*STRONG, *WEAK]
SCOPE_CHARS = 400
PARTS_AT_ONCE = 128
_MARK, _OTHER = "\x01", "\x02"


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as (start, rank, end, kind) in code points.

    Matches are fenced by a control character that the text is first freed of, and the text is
    split there: every second part is a match, and the lengths of the parts give its place."""
    fenced = F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}")
    long_enough = (
        (lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 8)
        if kind == "assign" else lambda match: F.lit(True)
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        span = F.struct(
            seen["at"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")
        )
        found = F.when(seen["inside"] & long_enough(part), F.concat(seen["spans"], F.array(span)))
        return F.struct(end.alias("at"), (~seen["inside"]).alias("inside"), found.otherwise(seen["spans"]).alias("spans"))

    # Each step copies the spans found so far, so parts are walked a block at a time; a block begins
    # outside of a match, as its size is even.
    def blocks(parts: Column) -> Column:
        last = F.floor((F.size(parts) - 1) / PARTS_AT_ONCE).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(parts, i * PARTS_AT_ONCE + 1, PARTS_AT_ONCE))

    def walk(seen: Column, block: Column) -> Column:
        start = F.struct(seen["at"].alias("at"), F.lit(False).alias("inside"), none.alias("spans"))
        return F.transform(F.array(F.aggregate(block, start, step)), lambda done: F.struct(
            done["at"].alias("at"), F.concat(seen["spans"], done["spans"]).alias("spans")
        ))[0]

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    # A lambda's argument is computed once, however often its body names it.
    return F.transform(F.array(F.split(fenced, _MARK)), lambda parts: F.when(
        F.size(parts) > 1, F.aggregate(blocks(parts), begin, walk, lambda seen: seen["spans"])
    ).otherwise(none))[0]


def _completed(rows: DataFrame) -> DataFrame:
    """The weak spans of each text that a complementary part stands near, as ``linked``."""
    parts = rows.filter(F.size("weak") > 0).select("mark_a", "mark_b", F.explode(F.concat("strong", "weak")).alias("span"))
    parts = parts.distinct()
    needs = F.create_map(*(F.lit(x) for kind, by in COMPLETED_BY.items() for x in (kind, ",".join(by))))

    def scopes(beside: int) -> Column:
        first, last = (F.floor(F.col(f"span.{edge}") / SCOPE_CHARS) for edge in ("start", "end"))
        return F.explode(F.sequence(first - beside, last + beside)).alias("scope")

    weak = parts.filter(F.col("span.kind").isin(*WEAK)).select(
        "mark_a", "mark_b", "span", F.explode(F.split(needs[F.col("span.kind")], ",")).alias("kind")
    ).select("*", scopes(0))
    # Each part is known in every scope it touches and the two beside them, so near pairs always meet.
    near = parts.select(
        "mark_a", "mark_b", F.col("span.kind").alias("kind"), F.col("span.start").alias("from"), F.col("span.end").alias("to"), scopes(1)
    )
    joined = weak.join(near, [
        *(weak[c] == near[c] for c in ("mark_a", "mark_b", "scope", "kind")),
        near["from"] - weak["span.end"] <= SCOPE_CHARS, weak["span.start"] - near["to"] <= SCOPE_CHARS,
    ], "left_semi")
    return joined.groupBy("mark_a", "mark_b").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per row: doc_id, strong and linked, both arrays of (start, rank, end, kind)
    by start and then kind, in code points with the end exclusive. A null or empty text has
    none; repeated rows get equal spans; a null doc_id stays null; an empty table gives no rows;
    other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.translate(whole_text(F.col("text")), _MARK, _OTHER)
    clean = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = clean.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("mark_a"), F.crc32(F.col("text").cast("binary")).alias("mark_b"),
        F.array_sort(F.concat(*(spans_of(F.col("text"), k, p) for k, p in STRONG.items()))).alias("strong"),
        F.concat(*(spans_of(F.col("text"), k, p) for k, p in WEAK.items())).alias("weak"),
    ).checkpoint()  # spans are small beside the texts, which are searched only once
    linked = _completed(rows)
    return rows.join(linked, ["mark_a", "mark_b"], "left").select(
        "doc_id", "strong", F.array_sort(F.coalesce("linked", F.slice("strong", 1, 0))).alias("linked")
    )


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
