"""Personal data and the terms that give it away.

Values of fixed form (mail and IP addresses, card and phone numbers) are found by
pattern. Hiding them is not enough where the words around them point to the same
person: a term discloses a protected value as far as the two occur together more
often than by chance. For a value v and a term t, with probabilities counted over all
documents,

    disclosure = log(p(v, t) / (p(v) p(t))) / -log p(v)

is the share of the information in v that t gives away, 1 when t never occurs without
v. Terms at or above a threshold are hidden as well, wherever they occur: a number is
generalised to [NUMBER], a capitalised word to [NAME], other words are removed.

A value and a term occur together in every document that holds both, however far
apart. They must do so in enough documents with different surroundings: copies of one
passage are no evidence. A value in fewer documents than that discloses nothing, so
pairs are only made for the values that recur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.expressions import chunks_of, once, part, running, total
from logtally.llm.storage import stored
from logtally.session import new_run_dir
from logtally.sources.tables import read_table

#: A match starts where its run of characters starts or where the last match ended,
#: and repetitions give nothing back. Both leave the matches of the plain patterns
#: (in the comments) as they are, and keep the search linear in very long texts.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), parts at most 255
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+, 14 to 19 digits with a right check digit. Other runs can't be
    # cards, so only whole runs of that length match.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    # \+[0-9][ ().0-9-]+[0-9], 10 to 15 digits
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]

TERM = r"[\p{L}\p{N}]{3,}"
#: Surroundings are so many characters on each side of a value, and so many words from
#: a term towards the value.
NEARBY_CHARACTERS = 60
NEARBY_WORDS = 8
#: Documents with different surroundings that a value and a term must share.
MIN_SURROUNDINGS = 3
MAX_DISCLOSURE = 0.9

SPAN = "struct<start:bigint,kind:int,end:bigint,value:string>"


def valid(kind: str, value: Column) -> Column:
    """Whether a match is a value of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        # From the right, every second digit counts double, less 9 if over 9.
        doubled = F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
        )
        return F.when(F.length(digits).between(14, 19), total(F.filter(doubled, lambda d: d.isNotNull()), "int") % 10 == 0).otherwise(False)
    return F.lit(True)


def matches(text: Column, pattern: Column, kind: int) -> Column:
    """All matches of a pattern as spans, in code points."""

    def placed(found: Column) -> Column:
        between = F.split(text, pattern)
        pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(m.alias("m"), b.alias("b")))

        def step(at: Column, p: Column) -> tuple[Column, Column]:
            begin = at + F.char_length(p["b"])
            end = begin + F.char_length(p["m"])
            return end, F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), p["m"].alias("value"))

        return running(pairs, F.lit(0).cast("long"), step, SPAN)

    none = F.array().cast(f"array<{SPAN}>")
    return once(F.regexp_extract_all(text, pattern, F.lit(0)), lambda f: F.when(F.size(f) == 0, none).otherwise(placed(f)))


def value_spans(text: Column) -> Column:
    """Spans of all values of fixed form, by start and then kind."""

    def of(i: int, kind: str) -> Column:
        return F.filter(matches(text, F.lit(PATTERNS[kind]), i), lambda s: valid(kind, s["value"]))

    return F.sort_array(F.concat(*[of(i, kind) for i, kind in enumerate(PATTERNS)]))


def written(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _placed_terms(text: Column) -> Column:
    """Array of (term, start, ahead, behind): all terms of a text with hashes of the words
    after and before them."""

    def one(spans: Column) -> Column:
        near = lambda i, step: F.xxhash64(*[F.lower(F.get(spans, i + step * k)["value"]) for k in range(1, NEARBY_WORDS + 1)])
        return F.transform(
            spans, lambda s, i: F.struct(F.lower(s["value"]).alias("term"), s["start"].alias("start"), near(i, 1).alias("ahead"), near(i, -1).alias("behind"))
        )

    return once(matches(text, F.lit(TERM), len(PATTERNS)), one)


def plain_value(span: Column) -> Column:
    """A value without what may differ between two ways to write it."""
    numbers = span["kind"].isin(KINDS.index("card"), KINDS.index("phone"))
    return F.when(numbers, F.regexp_replace(span["value"], "[^0-9]", "")).otherwise(F.lower(span["value"]))


def disclosing_terms(found: DataFrame, folder: str, threshold: float, surroundings: int) -> DataFrame:
    """Terms that disclose a value, with each document that holds them: doc_id, term.

    ``found`` has doc_id, text and spans.
    """
    def mentioned(spans: Column, chunks: Column) -> Column:
        """Each value with a hash of the text around it."""

        def one(s: Column) -> Column:
            first = F.greatest(s["start"] - NEARBY_CHARACTERS, F.lit(0).cast("long"))
            near = F.concat_ws(" ", part(chunks, first, s["start"] - first), part(chunks, s["end"], F.lit(NEARBY_CHARACTERS)))
            return F.struct(plain_value(s).alias("value"), s["start"].alias("start"), F.xxhash64(near).alias("near"))

        return F.transform(spans, one)

    # Numbers tell apart the documents that share an id.
    valued = stored(
        found.filter(F.size("spans") > 0).select(F.monotonically_increasing_id().alias("document"), "text", "spans"),
        f"{folder}/valued",
    )
    # One row per document and value, however often the document repeats it.
    mentions = stored(
        valued.select("document", F.explode(once(chunks_of(F.col("text")), lambda c: mentioned(F.col("spans"), c))).alias("s")).select("document", "s.*")
        .groupBy("document", "value")
        .agg(F.min("start").alias("start"), F.xxhash64(F.sort_array(F.collect_set("near"))).alias("near")),
        f"{folder}/mentions",
    )
    values = stored(
        mentions.groupBy("value").agg(F.count(F.lit(1)).alias("with_value")).filter(F.col("with_value") >= surroundings),
        f"{folder}/values",
    )
    recurring = stored(mentions.join(values, "value", "left_semi"), f"{folder}/recurring")
    n = float(max(found.select("doc_id").count(), 2))
    # A term together with a value wherever the value stands has the disclosure
    # log(with_term / n) / log(with_value / n). So terms in more documents than this disclose
    # no value, and those in too few lack surroundings; neither is paired with any.
    widest = values.agg(F.max("with_value")).first()[0] or 0
    most_documents = n ** (1 - threshold) * widest**threshold * (1 + 1e-9)
    held = found.select("doc_id", F.explode(_terms(F.col("text"))).alias("term"))
    frequencies = stored(
        held.groupBy("term").agg(F.count(F.lit(1)).alias("with_term")).filter(F.col("with_term").between(surroundings, most_documents)),
        f"{folder}/frequencies",
    )
    # Every text is split once, however many values it holds.
    terms = (
        valued.join(recurring.select("document").distinct(), "document", "left_semi")
        .select("document", F.explode(_placed_terms(F.col("text"))).alias("t")).select("document", "t.*")
        .join(frequencies.select("term"), "term", "left_semi").withColumnRenamed("start", "term_start")
    )
    towards = F.when(F.col("term_start") < F.col("start"), F.col("ahead")).otherwise(F.col("behind"))
    # One row per document, then per surrounding, then per pair: a passage copied into
    # very many documents is one row before it is counted. Of a repeated term, the
    # least hash stands for all its places.
    pairs = (
        stored(terms, f"{folder}/placed_terms").join(recurring, "document")
        .groupBy("value", "term", "document").agg(F.min(towards).alias("next"), F.first("near").alias("near"))
        .groupBy("value", "term", F.xxhash64("near", "next").alias("surrounding")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value", "term").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("surroundings"))
        .filter(F.col("surroundings") >= surroundings)
    )
    rare = F.log(F.lit(n) / F.col("with_value"))
    disclosure = F.log(F.col("together") * n / (F.col("with_value") * F.col("with_term"))) / rare
    disclosing = (
        pairs.join(values, "value").join(frequencies, "term").filter((rare > 0) & (disclosure >= threshold - 1e-12)).select("term").distinct()
    )
    return held.join(stored(disclosing, f"{folder}/disclosing"), "term", "left_semi")


def sanitisable_documents(
    documents: DataFrame, folder: str, threshold: float = MAX_DISCLOSURE, surroundings: int = MIN_SURROUNDINGS
) -> DataFrame:
    """``documents`` with ``found``, the values of fixed form, and ``hidden``, those and
    the terms that disclose them, as arrays of spans. A missing text has none.

    Terms are looked up by doc_id; rows that share an id share their terms.
    ``folder`` receives the intermediate tables.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", text.alias("text")).withColumn("spans", value_spans(F.col("text")))
    terms = stored(
        disclosing_terms(found, folder, threshold, surroundings)
        .groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("any_term")),
        f"{folder}/terms",
    ).withColumnRenamed("doc_id", "term_doc_id")

    def free(spans: Column) -> Column:
        """Disclosing terms outside the values."""
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("term_pattern"), F.lit(r")(?![\p{L}\p{N}])"))
        return F.filter(
            matches(text, pattern, len(PATTERNS)),
            lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
        )

    own = F.struct(*documents.columns).alias("document")
    joined = documents.select(own, value_spans(text).alias("found"), "doc_id").join(
        terms.withColumnRenamed("any_term", "term_pattern"), F.col("doc_id").eqNullSafe(F.col("term_doc_id")), "left"
    )
    text = F.coalesce("document.text", F.lit(""))
    return joined.select(
        "document", "found",
        F.when(F.col("term_pattern").isNull(), F.col("found"))
        .otherwise(F.sort_array(F.concat("found", free(F.col("found"))))).alias("hidden"),
    )


def personal_data(documents: DataFrame, folder: str) -> DataFrame:
    """Personal data per document.

    doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the values' spans written
    as kind:start:end) and spans (those of values and of disclosing terms).
    """
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(PATTERNS)
    ]
    return sanitisable_documents(documents, folder).select(
        "document.doc_id", *counts, F.sha2(written(F.col("found")), 256).alias("base_sha256"),
        written(F.col("hidden")).alias("spans"),
    )


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced; of overlapping spans the first is named."""
    term = (
        lambda v: F.when(v.rlike("^[0-9]+$"), "[NUMBER]").when(v.rlike(r"^\p{Lu}"), "[NAME]").otherwise("")
    )
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in PATTERNS])

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        name = F.when(s["start"] < at, "").when(s["kind"] < len(PATTERNS), F.get(names, s["kind"])).otherwise(term(s["value"]))
        kept = F.struct(at.alias("from"), F.greatest(s["start"] - at, F.lit(0).cast("long")).alias("n"), name.alias("name"))
        return F.greatest(at, s["end"]), kept

    def cut(parts: Column, chunks: Column) -> Column:
        texts = F.transform(parts, lambda p: F.concat(part(chunks, p["from"], p["n"]), p["name"]))
        return F.concat(F.array_join(texts, ""), F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.char_length(text)))

    parts = running(spans, F.lit(0).cast("long"), step, "struct<from:bigint,n:bigint,name:string>")
    return F.when(F.size(spans) == 0, text).otherwise(once(parts, lambda p: once(chunks_of(text), lambda c: cut(p, c))))


def sanitised_documents(documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` with personal data and disclosing terms hidden; n_chars follows."""
    clean = sanitisable_documents(documents, folder).select(
        "document", sanitised(F.col("document.text"), F.col("hidden")).alias("clean")
    )
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return clean.select(*[new.get(c, F.col("document")[c]).alias(c) for c in documents.columns])


def run_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents of a folder."""
    return personal_data(read_table(spark, tables, "documents"), new_run_dir(spark, "personal_data"))
