"""Removal of personal data and of the words that give it away.

Addresses and numbers are found by their form.  Other words can reveal a person
just as well, so the corpus is asked how strongly each word of a text with an
address or number points to it: the information that the word gives about the
entity, relative to all information there is.  Words above one threshold are
generalised, words above a higher one removed, in whatever text they stand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import RunFolder

GENERALISE_FROM = 0.7
REMOVE_FROM = 0.9
CONTEXT_CHARS = 60
LEAST_CONTEXTS = 3
"""Different surroundings of an entity with which a word must occur to count as evidence."""

TERM = r"\p{L}{4,}"
SPAN = "struct<start:int,kind_no:int,end:int,kind:string,value:string>"


@dataclass(frozen=True)
class Kind:
    """Entities of one form.

    `guard` and `filler` break up doubled separators, which no entity can
    hold, without moving any character.  Entities are then plain runs of
    characters, which the matcher finds without recursion in texts of any
    length.
    """

    name: str
    pattern: str
    guard: str | None = None
    filler: str = ""

    def valid(self, value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        if self.name == "ip":
            return F.forall(F.split(value, "[.]"), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
        if self.name == "card":
            return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
        if self.name == "phone":
            return F.length(digits).between(10, 15)
        return F.lit(True)


_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++\.[A-Za-z0-9.-]*{_LABEL}", r"\.(?=\.)", "_"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"[0-9][0-9\x20-]{12,}[0-9]", r"[\x20-](?=[\x20-])", "\n"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def located(text: Column, pattern: str | Column) -> Column:
    """Every match of a pattern as (start, end, value), in characters from 0, the end exclusive."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda f, b: F.struct(f.alias("f"), F.char_length(b).alias("b")))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["b"]
        end = start + F.char_length(x["f"])
        return F.struct(
            end.alias("at"),
            F.array_append(done["spans"], F.struct(start.alias("start"), end.alias("end"), x["f"].alias("value"))).alias("spans"),
        )

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])


def _entities_of_kind(text: Column, number: int) -> Column:
    kind = KINDS[number]
    plain = F.regexp_replace(text, kind.guard, kind.filler) if kind.guard else text
    valid = F.filter(located(plain, kind.pattern), lambda s: kind.valid(s["value"]))
    return F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind_no"), s["end"].alias("end"),
        F.lit(kind.name).alias("kind"), s["value"].alias("value"),
    )).cast(f"array<{SPAN}>")


def find_entities(text: Column) -> Column:
    """Spans of all kinds in a text, by start and then by kind."""
    signs = text.rlike(r"@|\+[0-9]|[0-9]\.[0-9]|[0-9][0-9\x20-]{12}")
    spans = F.array_sort(F.concat(*(_entities_of_kind(text, number) for number in range(len(KINDS)))))
    return F.when(signs, spans).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def _context_terms(near: DataFrame) -> DataFrame:
    """Words next to each entity: `text_key`, `entity`, `around` and `term`."""
    sides = near.select(
        "text_key", "entity", "around",
        F.explode(F.array(
            F.struct(F.col("left").alias("text"), (F.col("left_start") > 0).alias("cut_head"), F.lit(False).alias("cut_tail")),
            F.struct(F.col("right").alias("text"), F.lit(False).alias("cut_head"), (F.char_length("right") == CONTEXT_CHARS).alias("cut_tail")),
        )).alias("side"),
    )
    words = sides.select("text_key", "entity", "around", "side", F.explode(located(F.col("side.text"), TERM)).alias("w"))
    whole = ~(F.col("side.cut_head") & (F.col("w.start") == 0)) & ~(
        F.col("side.cut_tail") & (F.col("w.end") == F.char_length("side.text"))
    )
    return words.where(whole).select("text_key", "entity", "around", F.lower("w.value").alias("term"))


def _terms(text: Column) -> Column:
    """Different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _disclosing(texts: DataFrame, found: DataFrame, store: RunFolder) -> DataFrame | None:
    """Terms that reveal an entity: `term` and `disclosure`, 1 if the term occurs with nothing else.

    `texts` has every different text once, so copies of a text count as one.
    """
    near = found.where(F.size("near") > 0).select("text_key", F.explode("near").alias("n")).select("text_key", "n.*").distinct()
    near = store(near.withColumn("around", F.xxhash64("left", "right")), "near")
    often = near.groupBy("entity").agg(F.countDistinct("around").alias("n")).where(F.col("n") >= LEAST_CONTEXTS).select("entity")
    near_often = store(near.join(often, "entity"), "near_often")
    # One surrounding for each text, else an entity that a single text repeats would claim all its words.
    entities = near_often.groupBy("text_key", "entity").agg(F.min("around").alias("around"))
    inside = (
        entities.groupBy("text_key").agg(F.collect_list(F.struct("entity", "around")).alias("e")).join(texts, "text_key")
        .select("text_key", F.explode("e").alias("e"), _terms(F.col("text")).alias("terms"))
        .select("text_key", "e.entity", "e.around", F.explode("terms").alias("term"))
    )
    pairs = store(
        inside.union(_context_terms(near_often)).groupBy("entity", "term")
        .agg(F.countDistinct("around").alias("contexts"), F.countDistinct("text_key").alias("both"))
        .where(F.col("contexts") >= LEAST_CONTEXTS),
        "pairs",
    )
    if pairs.isEmpty():
        return None
    with_term = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    with_entity = entities.groupBy("entity").agg(F.count("*").alias("with_entity"))
    total = texts.count()
    gained = F.log2(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    whole = F.log2(F.lit(total) / F.col("with_entity"))
    return store(
        pairs.join(with_entity, "entity").join(with_term, "term")
        .select("term", F.when(whole > 0, F.least(gained / whole, F.lit(1.0))).otherwise(0.0).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE_FROM).groupBy("term").agg(F.max("disclosure").alias("disclosure")),
        "disclosing",
    )


def _marked(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """Every place of a disclosing term in every text: `text_key` and `words`, an array of spans."""
    spellings = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))
    hits = (
        texts.select("text_key", F.explode(spellings).alias("spelling")).withColumn("term", F.lower("spelling")).join(revealing, "term")
        .groupBy("text_key").agg(F.collect_list(F.struct("spelling", "disclosure")).alias("hits"))
    )
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("hits.spelling", "|"), F.lit(r")(?!\p{L})"))
    secret = F.map_from_entries(F.transform("hits", lambda h: F.struct(h["spelling"], h["disclosure"] >= REMOVE_FROM)))
    places = hits.join(texts, "text_key").select("text_key", secret.alias("secret"), located(F.col("text"), pattern).alias("places"))
    return places.select("text_key", F.transform("places", lambda w: F.struct(
        w["start"].alias("start"), F.lit(len(KINDS)).alias("kind_no"), w["end"].alias("end"),
        F.when(F.col("secret")[w["value"]], "secret").otherwise("term").alias("kind"), F.lower(w["value"]).alias("value"),
    )).cast(f"array<{SPAN}>").alias("words"))


def find_personal_data(docs: DataFrame, store: RunFolder) -> DataFrame:
    """Spans of personal data and of disclosing words in every document.

    `docs` has the columns `id` and `text`.  Returns `id`, `text_key` (SHA-256
    of the text), `base` (entities found by form) and `spans` (those and the
    words, whose kinds are `term` and `secret`), each an array by start.  Null
    and empty texts have no spans; repeated rows each get their own.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("id", text.alias("text")).withColumn("base", find_entities(F.col("text")))
    near = F.transform("base", lambda s: F.struct(
        F.xxhash64(s["kind"], s["value"]).alias("entity"),
        F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)).alias("left_start"),
        F.substring("text", F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("left"),
        s["end"].alias("right_start"), F.substring("text", s["end"] + 1, F.lit(CONTEXT_CHARS)).alias("right"),
    ))
    found = store(read.select("id", F.sha2("text", 256).alias("text_key"), "base", near.alias("near")), "found")
    texts = store(docs.select(F.sha2(text, 256).alias("text_key"), text.alias("text")).distinct(), "texts")
    revealing = _disclosing(texts, found, store)
    if revealing is None:
        return found.select("id", "text_key", "base", F.col("base").alias("spans"))
    marked = store(_marked(texts, revealing), "marked")
    free = F.filter(F.coalesce("words", F.expr(f"cast(array() as array<{SPAN}>)")), lambda w: ~F.exists(
        F.col("base"), lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return found.join(marked, "text_key", "left").select("id", "text_key", "base", F.array_sort(F.concat("base", free)).alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; `secret` spans leave nothing."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        sign = F.when((s["kind"] == "secret") | (s["start"] < done["at"]), "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], F.array(before, sign)).alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
