"""Finding credentials in texts, including weak ones that only count together.

A password assignment, an access key or a long hexadecimal run is reported on its own. A user
name, a random-looking key or a service address alone means little, so these weak parts are
reported only where complementary parts of one credential stand close to each other: each
part's interval, widened by the scope, is joined with those of the other kinds. Everything
runs as built-in column functions on the row that holds the text, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.shared import read_table, unused_name
from forgemetrics.llm.spans import let, reaches, replace_spans, running_totals

SPAN = "struct<start: int, rank: int, end: int, kind: string>"


@dataclass(frozen=True)
class Part:
    """A pattern whose matches are spans of ``kind``; a match counts if its capture
    ``group`` has ``least`` characters or more. ``role`` is what it adds to a credential."""

    kind: str
    pattern: str
    role: str
    group: int = 0
    least: int = 0


#: Reported wherever they occur.
STRONG = (
    Part(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "secret", group=2, least=12,
    ),
    Part("access", r"AKIA[A-Z0-9]{14,}", "identifier"),
    Part("hex", r"[0-9a-f]{16,}", "other"),
)
#: Reported only together with complementary parts.
WEAK = (
    Part(
        "identifier",
        r"""\b(?i:user(?:_?name)?|login|account(?:_?id)?|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
        "identifier",
    ),
    Part(
        "key",
        r"(?<![A-Za-z0-9+/_-])(?=[a-z+/0-9]*[A-Z])(?=[A-Z+/0-9]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}+={0,2}",
        "secret",
    ),
    Part("endpoint", r"""\b[A-Za-z][A-Za-z0-9+.-]{1,15}+://[^\s"'<>]{4,}""", "endpoint"),
)
SCOPE = 400  # characters between parts that may belong to one credential
MARK = "[secret]"


def _spans(text: Column, part: Part, rank: int) -> Column:
    """Spans of the leftmost matches that don't overlap, in code points, end exclusive."""
    none = F.array().cast(f"array<{SPAN}>")
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group)).alias("value"),
    )
    gaps = F.split(text, part.pattern, -1)
    sizes = F.zip_with(found, gaps, lambda match, gap: F.struct(
        F.length(match["match"]).alias("size"),
        F.length(match["value"]).alias("value"),
        F.coalesce(F.length(gap) + F.length(match["match"]), F.lit(0)).alias("step"),
    ))

    def placed(matches: Column) -> Column:
        ends = running_totals(F.transform(matches, lambda m: m["step"]))
        spans = F.zip_with(matches, ends, lambda match, end: F.struct(
            F.when(match["value"] >= part.least, end - match["size"]).alias("start"), F.lit(rank).alias("rank"),
            end.alias("end"), F.lit(part.kind).alias("kind"),
        ))
        return F.filter(spans, lambda span: span["start"].isNotNull())

    return F.when(text.rlike(part.pattern), let(sizes, placed)).otherwise(none)


def find_secrets(
    docs: DataFrame, text_col: str = "text", out_col: str = "secrets", scope: int = SCOPE
) -> DataFrame:
    """Add ``out_col``: the array of credential spans ``(start, rank, end, kind)`` of each
    whole text, sorted by start and then by rank, the order in which kinds are listed.

    A weak identifier counts if a secret part is within ``scope`` characters, a weak key if
    an identifier is, a service address if both are. Null and empty texts have no spans;
    repeated rows each keep their own; a column already named ``out_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = [*STRONG, *WEAK]
    spans = docs.withColumn(
        out_col, F.struct(*[_spans(text, part, rank).alias(part.kind) for rank, part in enumerate(parts)])
    )
    with_role = {role: [F.col(out_col)[p.kind] for p in parts if p.role == role] for role in ("identifier", "secret")}
    needs = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}

    def linked(part: Part) -> Column:
        def complete(span: Column) -> Column:
            near = F.lit(True)
            for role in needs[part.role]:
                near = near & F.exists(F.array(*with_role[role]), lambda spans: reaches(
                    spans, span["start"] - scope, span["end"] + scope))
            return near

        return F.filter(F.col(out_col)[part.kind], complete)

    every = F.concat(*[F.col(out_col)[p.kind] for p in STRONG], *[linked(p) for p in WEAK])
    return spans.withColumn(out_col, F.array_sort(every))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = MARK, scope: int = SCOPE) -> DataFrame:
    """``docs`` with every credential span of the text replaced by ``mark``; spans that
    overlap become one. Texts without spans, null ones included, stay as they are."""
    found = unused_name(docs, "secrets")
    clean = F.when(F.size(found) > 0, replace_spans(F.col(text_col), F.col(found), mark)).otherwise(F.col(text_col))
    return find_secrets(docs, text_col, found, scope).withColumn(text_col, clean).drop(found)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many credentials of each strong kind it holds, a digest of where
    they are, and all spans found, to decide what to redact before training."""
    docs = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["rank"] < len(STRONG))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id",
        *[count(part.kind) for part in STRONG],
        F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
