"""Personal data and the terms that give it away.

Four patterns find protected entities: mail addresses, IP addresses, card and
phone numbers.  Hiding these is not enough if another word reveals whom they belong
to.  How much a term discloses is estimated from the corpus: if most texts with
the term hold the entity, knowing the term leaves hardly any of the entity's
information missing.  Such terms are hidden wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.prefilter import likely
from threadpulse.llm.storage import stored

# Each pattern may start only where a run of its first characters starts, or
# where the last match ended: no other start can succeed, and long runs are
# then read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character that every match of the pattern holds.
MARKS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
KINDS = tuple(PATTERNS)
WORD = r"[\p{L}\p{N}]+"
# Share of the texts with a term that have to hold the entity which it discloses.
LEAST_SHARE = 0.5
# Different surroundings in which a term has to meet an entity, and their letters
# on either side of it.
SURROUNDINGS = 2
SIDE = 30
# An entity in more than this share of all texts is public.
PUBLIC_SHARE = 1 / 8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number of at most 19 digits passes the check of card numbers."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + doubled

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match is an entity: ranges, lengths and check digits."""
    digits = _digits(value)
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits))
                  .otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _placed(pattern: Column, kind: str) -> Column:
    """For each match: kind, number, letters since the last match and value."""
    zipped = F.arrays_zip(F.transform(F.split("text", pattern, -1), F.length),
                          F.regexp_extract_all("text", pattern, F.lit(0)))
    return F.transform(zipped, lambda z, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), z["0"].alias("gap"), z["1"].alias("value")))


def _matches(kind: str) -> Column:
    mark = F.col("text").contains(MARKS[kind]) if MARKS[kind] else F.lit(True)
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,value:string>>")
    return F.when(mark & F.col("text").rlike("[0-9@]"),
                  _placed(F.lit(PATTERNS[kind]), kind)).otherwise(none)


def _with_places(matches: DataFrame) -> DataFrame:
    """Adds start and end to the matches of each row and kind."""
    earlier = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(earlier)
    return (matches.filter("kind is null or value is not null")
            .withColumn("end", end).withColumn("start", F.col("end") - F.length("value")))


def find_entities(texts: DataFrame) -> DataFrame:
    """One row per entity, and one with a null kind per text.

    ``texts`` has the columns row (a number of its own for each), doc_id and text.

    Columns: row, doc_id, kind, value, start, end (code points, end exclusive).
    """
    own = F.array(F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (
        ("kind", "string"), ("i", "int"), ("gap", "int"), ("value", "string"))]))
    rows = texts.select("row", "doc_id", F.inline(F.concat(own, *map(_matches, KINDS))))
    return (_with_places(rows)
            .filter(F.col("kind").isNull() | _holds(F.col("kind"), F.col("value")))
            .select("row", "doc_id", "kind", "value", "start", "end"))


def _words(column: str = "text") -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(column, F.lit(WORD), F.lit(0)), F.lower))


def _name_parts() -> Column:
    """Words of three letters or more in the name of a mail address."""
    name = F.when(F.col("entity").contains("@"), F.substring_index("entity", "@", 1)).otherwise("")
    return F.array_distinct(F.filter(F.split(name, r"[^\p{L}]+"), lambda w: F.length(w) >= 3))


def term_evidence(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Terms that may disclose an entity, with the number of texts that hold both.

    Two kinds of evidence count.  A part of a mail address's own name needs no
    more than that.  Any other term has to meet the entity in surroundings that
    differ: they count as as many as equally frequent ones would, by their
    collision entropy, so the many near copies of one text hardly exceed one.

    Columns: term, both.
    """
    held = stored(entities.filter("kind is not null").groupBy("row", F.lower("value").alias("entity"))
                  .agg(F.min("start").alias("start"), F.min_by("end", "start").alias("end")),
                  "entity-places")
    rows = held.select("row").distinct()
    marked = stored(likely(texts, rows, "row").join(rows, "row", "left_semi"), "texts-with-entities")
    once = marked.join(marked.groupBy(F.xxhash64("text")).agg(F.min("row").alias("row")), "row",
                       "left_semi")
    around = F.concat_ws("\n", F.expr(f"substring(text, cast(greatest(start - {SIDE}, 0) as int) + 1,"
                                      f" cast(least(start, {SIDE}) as int))"),
                         F.expr(f"substring(text, cast(end as int) + 1, {SIDE})"))
    places = stored(once.join(held, "row").select(
        "entity", F.xxhash64(around).alias("around"),
        F.array_except(_words(), _words("entity")).alias("words")), "entity-words")
    spread = places.groupBy("entity").agg(F.count(F.lit(1)).alias("both"))
    often = spread.filter(F.col("both").between(2, F.greatest(
        F.lit(2), F.lit(texts.count() * PUBLIC_SHARE)))).select("entity")
    n = F.col("n")
    met = (places.join(often, "entity").select("entity", "around", F.explode("words").alias("term"))
           .groupBy("entity", "term", "around").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("entity", "term").agg(F.sum(n).alias("both"), F.sum(n * n).alias("squares"))
           .filter(F.col("both") * F.col("both") >= SURROUNDINGS * F.col("squares")))
    own = spread.select("both", F.explode(_name_parts()).alias("term"))
    # Texts with entities alone already show that most terms are too common.
    common = once.select(F.explode(_words()).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("seen"))
    return (met.select("term", "both").unionByName(own.select("term", "both")).groupBy("term")
            .agg(F.max("both").alias("both")).join(common, "term")
            .filter(F.col("both") >= LEAST_SHARE * F.col("seen")).select("term", "both"))


def revealing_terms(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """The rows that hold terms which disclose an entity, with these terms.

    A term discloses an entity if at least half of the different texts with the
    term hold the entity: at most one bit of information is missing then,
    whatever the size of the corpus.

    Columns: row, terms (lower case).
    """
    evidence = stored(term_evidence(texts, entities), "term-evidence")
    words = texts.select("row", F.xxhash64("text").alias("same"), F.explode(_words()).alias("term"))
    found = stored(likely(words, evidence, "term").join(evidence, "term"), "term-places")
    telling = (found.groupBy("term").agg(F.count_distinct("same").alias("n"), F.first("both").alias("both"))
               .filter(F.col("both") >= LEAST_SHARE * F.col("n")))
    return found.join(telling.select("term"), "term", "left_semi").groupBy("row").agg(
        F.collect_set("term").alias("terms"))


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of each row's terms in its text, as whole words in any case.

    Columns: row, doc_id, kind ('term'), start, end.
    """
    def step(done: Column, word: Column) -> Column:
        start = done["at"] + word["gap"]
        end = start + F.coalesce(F.length(word["value"]), F.lit(0))
        place = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(
            F.array_contains("terms", F.lower(word["value"])), F.concat(done["places"], place))
            .otherwise(done["places"]).alias("places"))

    none = F.struct(F.lit(0).cast("bigint").alias("at"),
                    F.array().cast("array<struct<start:bigint,end:bigint>>").alias("places"))
    places = F.aggregate(_placed(F.lit(WORD), "term"), none, step, lambda done: done["places"])
    return likely(texts, terms, "row").join(terms, "row").select(
        "row", "doc_id", F.lit("term").alias("kind"), F.inline(places))


def personal_data(documents: DataFrame) -> DataFrame:
    """All spans of each whole text that have to be hidden.

    Null texts count as empty; documents without personal data have an empty
    list.  Repeated rows are searched one by one.  Terms inside an entity are
    hidden with it and have no span of their own.

    Columns: doc_id, spans (array of kind, start and end; entities by kind, then
    terms, each by place).
    """
    texts = stored(documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"),
                                    F.monotonically_increasing_id().alias("row")), "personal-texts")
    entities = stored(find_entities(texts), "personal-entities")
    terms = find_terms(texts, stored(revealing_terms(texts, entities), "revealing-terms"))
    order = F.array_position(F.array(*map(F.lit, (*KINDS, "term"))), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct(order.alias("o"), "start", "end", "kind"))
    covered = F.max(F.when(F.col("kind") != "term", F.col("end"))).over(
        Window.partitionBy("row").orderBy("start"))
    return (entities.select("row", "doc_id", "kind", "start", "end").unionByName(terms)
            .withColumn("covered", covered)
            .filter(~F.coalesce((F.col("kind") == "term") & (F.col("covered") >= F.col("end")),
                                F.lit(False)))
            .groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))
            .select("doc_id", F.transform("spans", lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
                .alias("spans")))


def hide_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, terms by ``[term]``.
    Where spans overlap, the one that starts first is named."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def replace(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"].cast("int") + 1,
                           F.greatest(F.lit(0), s["start"] - done["at"]).cast("int"))
        label = F.when(s["start"] >= done["at"], F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.concat(done["out"], kept, F.coalesce(label, F.lit(""))).alias("out"),
                        F.greatest(done["at"], s["end"]).cast("bigint").alias("at"))

    return F.aggregate(ordered, start, replace, lambda done: F.concat(
        done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
