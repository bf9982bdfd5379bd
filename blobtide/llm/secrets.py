"""Secret scanning with multipart credential linking.

Strong patterns are secrets on their own.  Weak ones, such as a login name, a
long random token or a service address, are everywhere in harmless text; they
are reported only where complementary parts of one credential stand within the
same scope: an identifier needs a secret near it, a secret an identifier or an
endpoint, and an endpoint both.  The parts of a text are joined by interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.llm.spans import Kind, count_of, in_chunks, listed, once, spans_in

SCOPE = 200
_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = rf"(?:(?i:password|passwd|secret|token|api_?key)){_VALUE}"

STRONG = [
    Kind("assign", rf"{_ASSIGN}[A-Za-z0-9+/_.=-]+", valid=lambda m: m.rlike(rf"^{_ASSIGN}[A-Za-z0-9+/_.=-]{{6,}}$")),
    Kind("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    Kind("hex", "(?<![0-9a-f])[0-9a-f]{24,}"),
]
WEAK = [
    Kind("login", rf"(?i:user(?:name|_id)?|login|client_id|account_id){_VALUE}[A-Za-z0-9._@-]{{3,}}"),
    Kind(
        "opaque",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}",
        valid=lambda m: m.rlike("[A-Z]") & m.rlike("[a-z]") & m.rlike("[0-9]"),
    ),
    Kind("endpoint", r"""[a-z][a-z0-9+]{1,15}://[^\x20\x09-\x0D"'<>]{3,}""", "://"),
]
IDENTIFIERS, SECRETS, ENDPOINTS = ("access", "login"), ("assign", "hex", "opaque"), ("endpoint",)


def linked(parts: Column, scope: int = SCOPE) -> Column:
    """The strong spans, and the weak ones whose complement lies within ``scope`` characters.

    ``parts`` are in order, so each chunk of them is compared with those in its reach alone.
    """

    def near(span: Column, others: Column, kinds: tuple[str, ...]) -> Column:
        return F.exists(
            others,
            lambda other: other["kind"].isin(*kinds)
            & ((other["start"] >= span["end"]) | (other["end"] <= span["start"]))
            & (other["start"] <= span["end"] + scope)
            & (other["end"] >= span["start"] - scope),
        )

    def complete(span: Column, others: Column) -> Column:
        kind = span["kind"]
        return (
            F.when(kind == "login", near(span, others, SECRETS))
            .when(kind == "opaque", near(span, others, IDENTIFIERS) | near(span, others, ENDPOINTS))
            .when(kind == "endpoint", near(span, others, IDENTIFIERS) & near(span, others, SECRETS))
            .otherwise(True)
        )

    def chunk(some: Column) -> Column:
        ends = F.struct((some[0]["start"] - scope).alias("low"), (F.array_max(F.transform(some, lambda s: s["end"])) + scope).alias("high"))
        reach = once(ends, lambda r: F.filter(parts, lambda other: (other["end"] >= r["low"]) & (other["start"] <= r["high"])))
        return once(reach, lambda others: F.filter(some, lambda span: complete(span, others)))

    return F.flatten(in_chunks(parts, chunk))


def with_secrets(docs: DataFrame, text_column: str = "text", column: str = "secrets") -> DataFrame:
    """Add an array of secret spans to each row; null and empty texts have none.

    An input column of the same name is replaced; all others, and repeated
    rows, pass unchanged.
    """
    return docs.withColumn(column, once(spans_in(F.col(text_column), STRONG + WEAK), lambda parts: linked(parts)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each row of ``documents``: counts, digest of the strong spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    strong = F.filter("secrets", lambda s: s["rank"] < len(STRONG))
    return with_secrets(docs).select(
        "doc_id",
        *[count_of("secrets", k.name).alias(f"n_{k.name}") for k in STRONG],
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
