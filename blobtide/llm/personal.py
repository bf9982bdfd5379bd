"""Personal data, and terms that give it away.

Patterns find the protected entities: mail addresses, internet addresses, card
and phone numbers.  Removing them may not be enough, since other words of the
text can reveal whom it speaks of.  Corpus co-occurrence says how much: a term's
disclosure of an entity is their pointwise mutual information as a share of all
the information that the entity carries, 1 if the term never occurs without it.
Terms above the threshold are marked in the documents that hold the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.llm.groups import broadcast_small
from blobtide.llm.spans import SPAN, Kind, count_of, listed, replaced, spans_of, with_spans
from blobtide.session import ensure_checkpoint_dir

LEAST_TEXTS = 3
DISCLOSURE = 0.9
#: A term stands between characters other than these, so punctuation around it does not hide it.
_LETTERS = r"\p{L}\p{M}\p{N}"
TERM_LIST_BYTES = 10_000_000


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits pass the card check: every second one from the right counts double."""
    backwards = F.reverse(digits(match))

    def value(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    places = F.sequence(F.lit(1), F.length(backwards))
    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _card(match: Column) -> Column:
    return F.when(F.length(digits(match)).between(12, 19), luhn(match)).otherwise(False)


# A match begins where a run of its first characters does, or where the last
# match ended.  Saying so keeps the search linear in long runs.
KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        "@",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+",
        valid=lambda m: m.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"),
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", valid=_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", valid=lambda m: F.length(digits(m)).between(9, 15)),
]


def _entity(span: Column) -> Column:
    return F.xxhash64(span["kind"], F.lower(span["match"]))


def _terms(text: Column) -> Column:
    """The different words of a text that can become terms, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), f"[^{_LETTERS}]+"), lambda w: w.rlike(r"^\p{L}{3,}$")))


def revealing_terms(docs: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """(entity, term) for terms whose disclosure of the entity reaches ``threshold``.

    All counts are of different whole texts, so copies prove nothing, and a
    term must share at least three of them with the entity.  Entities
    themselves are no terms.
    """
    texts = with_spans(docs.select("text").where("text is not null").distinct(), "text", KINDS, "personal")
    rest = F.when(F.size("personal") > 0, replaced("text", "personal", F.lit(" "))).otherwise(F.col("text"))
    holding = (
        texts.where(F.size("personal") > 0)
        .select(F.array_distinct(F.transform("personal", _entity)).alias("entities"), _terms(rest).alias("terms"))
        .checkpoint()
    )
    held = holding.select(F.explode("entities").alias("entity"), "terms")
    entities = held.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= LEAST_TEXTS).checkpoint()
    pairs = (
        held.join(broadcast_small(entities, entities.count()), "entity")
        .select("entity", "with_entity", F.explode("terms").alias("term"))
        .groupBy("entity", "with_entity", "term")
        .agg(F.count("*").alias("both"))
        .where(F.col("both") >= LEAST_TEXTS)
        .checkpoint()
    )
    n_pairs = pairs.count()
    if not n_pairs:
        return pairs.select("entity", "term")
    spread = (
        texts.select(F.explode(_terms(rest)).alias("term"))
        .join(broadcast_small(pairs.select("term").distinct(), n_pairs), "term", "left_semi")
        .groupBy("term").agg(F.count("*").alias("with_term"))
    )
    total = F.lit(float(docs.select("text").where("text is not null").distinct().count()))
    mutual = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    whole = F.log(total / F.col("with_entity"))
    return pairs.join(spread, "term").where((whole > 0) & (mutual >= threshold * whole)).select("entity", "term")


def with_personal_data(docs: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """Add ``personal``, an array of spans: the entities of ``KINDS``, and as kind "term" what reveals them.

    Null and empty texts have none.  An input column named personal is
    replaced; all others, and repeated rows, pass unchanged.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "personal"]
    found = with_spans(docs.select("text", F.struct(*kept).alias("row")), "text", KINDS, "personal")
    holding = found.where(F.size("personal") > 0)
    revealing = revealing_terms(docs, threshold).checkpoint()
    n_revealing = revealing.count()
    if not n_revealing:
        return found.select("row.*", "personal")
    key = F.xxhash64("text")
    terms = (
        holding.select(key.alias("key"), F.explode(F.transform("personal", _entity)).alias("entity"))
        .join(broadcast_small(revealing, n_revealing), "entity")
        .groupBy("key")
        .agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("terms"))
        .checkpoint()
    )
    n_bytes = terms.agg(F.coalesce(F.sum(F.octet_length("terms") + 16), F.lit(0))).first()[0]
    marked = found.withColumn("key", key).join(broadcast_small(terms, n_bytes, TERM_LIST_BYTES), "key", "left")
    any_term = F.concat(F.lit(rf"(?iu)(?<![{_LETTERS}])(?:"), "terms", F.lit(rf")(?![{_LETTERS}])"))
    more = F.when(F.col("terms").isNotNull(), spans_of(F.col("text"), any_term, "term", len(KINDS)))
    spans = F.array_sort(F.concat("personal", F.coalesce(more, F.array().cast(f"array<{SPAN}>"))))
    return marked.select("row.*", spans.alias("personal"))


def sanitised(docs: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """The documents with personal data and revealing terms generalised to their kind, such as [email].

    Null and empty texts stay as they are, and so do repeated rows and all other columns.
    """
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    text = replaced("text", "personal")
    return with_personal_data(rows, threshold).select(F.col("document").withField("text", text).alias("document")).select("document.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each row of ``documents``: counts, digest of the entities' spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    entities = F.filter("personal", lambda s: s["rank"] < len(KINDS))
    return with_personal_data(docs).select(
        "doc_id",
        *[count_of("personal", k.name).alias(f"n_{k.name}") for k in KINDS],
        F.sha2(listed(entities), 256).alias("base_sha256"),
        listed("personal").alias("spans"),
    )
