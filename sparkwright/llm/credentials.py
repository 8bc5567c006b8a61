r"""Find credentials in texts and tell live ones from widely copied examples, in DataFrame operations only.

Patterns find candidates. Their values are hashed and counted over the whole corpus by distinct repositories and
owners: a value that many owners hold is an example from a manual, one that a single owner holds looks live. The
counts also find what the patterns alone would miss: a value that is named as a credential in one place and stands
bare in another, and random-looking strings that only one owner has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.tables import stored

#: Kinds of matches in the order in which they are listed: pattern, group of the value, least length of the value.
PATTERNS = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "bare": (r"[A-Za-z0-9+/_=-]{12,}", 0, 12),
}
BASE_KINDS = ("assign", "access", "hex")
#: What a text must hold for a match that counts; cheaper to look for than the matches.
SIGNS = {
    "assign": r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    "access": "AKIA",
    "hex": "[0-9a-f]{16}",
    "bare": "[A-Za-z][+/_=-]*[0-9]|[0-9][+/_=-]*[A-Za-z]",
}
#: A value that more owners hold is an example.
MOST_OWNERS = 1
#: What a bare string looks like that is taken for a credential without being named one: long, mixed, digits throughout.
RANDOM = r"^(?=.*[a-z])(?=.*[A-Z])(?=(?:[^0-9]*[0-9]+[^0-9]+){3})[A-Za-z0-9_-]{20,}$"


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind: its number, the match's number, characters before it since the last one, its length and value."""
    pattern, group, _ = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    both = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    numbered = F.transform(both, lambda m, i: F.struct(
        F.lit(list(PATTERNS).index(kind)).alias("kind"), i.alias("i"), m["gap"].alias("gap"), F.length(m["all"]).alias("size"), m["value"].alias("value")))
    found = F.filter(numbered, lambda m: m["value"].isNotNull())  # after the last match there is only text
    return F.when(text.rlike(SIGNS[kind]), found).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,value:string>>"))


def ownership(spans: DataFrame) -> DataFrame:
    """For each value, how many owners and repositories hold it and whether it is named as a credential anywhere.

    Each step counts distinct keys of the next, so a value that is in every text is counted on all machines.
    """
    named = F.max(F.col("kind") < 2)
    held = spans.groupBy("digest", "owner", "repository").agg(named.alias("named"))
    owned = held.groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("n"), F.max("named").alias("named"))
    return owned.groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"), F.max("named").alias("named"))


def find_credentials(texts: DataFrame, text: str, row_id: str, repository: str, owner: str) -> DataFrame:
    """The credentials of each text.

    Returns per row: ``row_id`` and spans, ordered by start and kind: start and end (characters, end exclusive),
    kind (a key of ``PATTERNS``), owners and repositories (how many hold the value) and live (whether no more than
    MOST_OWNERS owners hold it). Matches of BASE_KINDS are always listed. A ``bare`` one is listed if it is live, lies
    outside the others, and is named as a credential elsewhere or looks random.

    Null and empty texts have no spans. Null owners count as one owner, null repositories as one of each owner. Ids
    may repeat or be null; repeated rows count as rows of their own. An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), F.col(row_id).alias("id"), F.col(repository).alias("repository"), F.col(owner).alias("owner"),
        F.concat(*[matches(content, kind) for kind in PATTERNS]).alias("found")), "credential-matches")
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select("row", "repository", "owner", F.inline("found")).withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in PATTERNS.values()]), F.col("kind") + 1)
    bare = F.col("kind") == len(BASE_KINDS)
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    placed = placed.where((F.length("value") >= least) & (~bare | mixed)).select(
        "row", "repository", "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end",
        F.sha2("value", 256).alias("digest"), F.col("value").rlike(RANDOM).alias("random"))
    spans = stored(placed, "credential-spans")
    judged = spans.join(ownership(spans), "digest").withColumn("live", F.col("owners") <= MOST_OWNERS)
    judged = judged.where(~bare | (F.col("live") & (F.col("named") | F.col("random"))))
    in_text = Window.partitionBy("row").orderBy("start", "kind")
    base_end, base_start = F.max(F.when(~bare, F.col("end"))), F.min(F.when(~bare, F.col("start")))
    earlier = base_end.over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    later = base_start.over(in_text.rowsBetween(1, Window.unboundedFollowing))
    outside = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    judged = judged.withColumn("outside", outside).where(~bare | F.col("outside"))
    span = F.struct("start", "kind", "end", "owners", "repositories", "live")
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    names = F.array(*[F.lit(k) for k in PATTERNS])
    named_kinds = F.transform(F.coalesce("spans", F.array()), lambda s: s.withField("kind", F.element_at(names, s["kind"] + 1)))
    return rows.select("row", "id").join(listed, "row", "left").select(F.col("id").alias(row_id), named_kinds.alias("spans"))
