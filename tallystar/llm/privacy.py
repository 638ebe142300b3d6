"""Finding personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Words can reveal them too: a name that hardly occurs without a
certain phone number near it tells whose number that is. Counts over the whole
corpus say how much: a word discloses the share
``(log p(entity | word) - log p(entity)) / -log p(entity)`` of an entity's
information. Words above one threshold are replaced by a general term, those
above a higher one are removed. Everything runs as built-in functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.storage import stored
from tallystar.operators.ranking import chunked_running_sum
from tallystar.sources.extract import read_table

#: Patterns by kind, in the order in which spans with the same start are listed. Quantifiers are possessive where
#: nothing could be gained by giving characters back, so that long runs take linear time.
LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: Characters on both sides of an entity whose words may reveal it.
NEAR_CHARS = 80
SPAN = "struct<start: int, rank: int, end: int, kind: string, action: string>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: What a match must fulfil besides its pattern.
CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: ~F.exists(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) > 3) & ~F.exists(F.split(value, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") > 255),
    "card": lambda value: F.length(digits(value)).between(12, 19) & F.call_function("luhn_check", digits(value)),
    "phone": lambda value: F.length(digits(value)).between(9, 15),
}


def matches(text: str, pattern: Column, kind: str) -> Column:
    """Array of (kind, value, gap, next): the pattern's leftmost matches, each with the texts between it and its neighbours."""
    gaps = F.split(text, pattern)
    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"), gaps.alias("gap"), F.slice(gaps, F.lit(2), F.length(text) + 1).alias("next"))
    return F.transform(F.filter(parts, lambda part: part["value"].isNotNull()), lambda part: F.struct(
        F.lit(kind).alias("kind"), part["value"].alias("value"), part["gap"].alias("gap"), part["next"].alias("next")))


def located(found: DataFrame) -> DataFrame:
    """The matches of the array column ``parts`` as rows with their start and end, and the texts before and after them."""
    kept = [c for c in found.columns if c not in ("id", "parts")]
    near = [F.right(F.concat(F.lit(" "), "part.gap"), F.lit(NEAR_CHARS)).alias("before"), F.left(F.concat("part.next", F.lit(" ")), F.lit(NEAR_CHARS)).alias("after")]
    each = found.dropDuplicates(["id"]).select("id", *kept, F.posexplode("parts").alias("place", "part"))
    rows = each.select(F.struct("id", "part.kind").alias("of"), "place", *kept, "part.value", *near, (F.length("part.gap") + F.length("part.value")).alias("length"))
    placed = chunked_running_sum(stored(rows, "matches"), "of", "place", F.col("length"), "end")
    end = F.col("end").cast("int")
    return placed.select("of.id", *kept, (end - F.length("value")).alias("start"), end.alias("end"), "of.kind", "value", "before", "after")


def entities_in(texts: DataFrame) -> DataFrame:
    """Every match that passes its kind's check, with hashes of its text's first and last characters."""
    ends = [F.xxhash64(F.left("text", F.lit(40))).alias("opening"), F.xxhash64(F.right("text", F.lit(40))).alias("closing")]
    parts = F.concat(*(matches("text", F.lit(pattern), kind) for kind, pattern in PATTERNS.items()))
    passed = F.lit(False)
    for kind, check in CHECKS.items():
        passed = F.when(F.col("kind") == kind, check(F.col("value"))).otherwise(passed)
    return located(texts.where(has_entities("text")).select("id", *ends, parts.alias("parts"))).where(passed)


def has_entities(text: str) -> Column:
    """Whether a text may hold personal data; plain characters are looked for before patterns."""
    either = F.col(text).rlike(PATTERNS["ip"]) | F.col(text).rlike(PATTERNS["card"])
    return either | (F.contains(text, F.lit("@")) & F.col(text).rlike(PATTERNS["email"])) | (F.contains(text, F.lit("+")) & F.col(text).rlike(PATTERNS["phone"]))


def words(text: str | Column) -> Column:
    """Lower-case runs of letters; the first and last one may be empty."""
    return F.split(F.lower(text), r"\P{L}+")


def independent(entities: DataFrame) -> DataFrame:
    """(kind, value, id, source) for each entity's documents: copies of one text, near copies included, share a source.

    A document stands alone if none of the entity's others has the same first or last characters; all the rest count as one source.
    """
    one = ["kind", "value"]
    found = entities.select(*one, "id", "opening", "closing").distinct()
    shared = [found.groupBy(*one, end).agg(F.count(F.lit(1)).alias(f"same_{end}")) for end in ("opening", "closing")]
    counted = found.join(shared[0], [*one, "opening"]).join(shared[1], [*one, "closing"])
    alone = (F.col("same_opening") == 1) & (F.col("same_closing") == 1)
    return counted.select(*one, "id", F.when(alone, F.col("opening")).otherwise(F.lit(0)).alias("source"))


def revealing_terms(entities: DataFrame, texts: DataFrame, generalise_above: float, remove_above: float, least_sources: int) -> DataFrame:
    """(term, action) for words that disclose an entity, near which they stand in ``least_sources`` independent texts or more.

    ``entities`` has a row for each mention, ``texts`` every text of the corpus.
    """
    one = ["kind", "value"]
    near = entities.join(independent(entities), [*one, "id"]).select(*one, "source", F.explode(F.concat(words("before"), words("after"))).alias("term")).where(F.length("term") >= 3)
    counted = near.groupBy(*one, "term", "source").agg(F.count(F.lit(1)).alias("n"))
    met = stored(counted.groupBy(*one, "term").agg(F.sum("n").alias("near"), F.count(F.lit(1)).alias("sources")).where(F.col("sources") >= least_sources), "near-terms")
    if met.isEmpty():
        return met.select("term", F.lit("").alias("action"))
    found = texts.select(F.explode(words("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    mentions = entities.groupBy(*one).agg(F.count_distinct("id").alias("documents"))
    known = -F.log(F.col("documents") / F.lit(texts.count()))
    disclosed = F.when(known > 0, (F.log(F.least(F.col("near") / F.col("n"), F.lit(1.0))) + known) / known).otherwise(0.0)
    scored = met.join(found, "term").join(mentions, one).groupBy("term").agg(F.max(disclosed).alias("disclosed"))
    return scored.where(F.col("disclosed") >= generalise_above).select("term", F.when(F.col("disclosed") >= remove_above, "remove").otherwise("generalise").alias("action"))


def term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, start, end, kind, action) for every revealing word in the texts."""
    terms = stored(terms, "revealing-terms")
    likely = texts.select("id", F.explode(F.array_distinct(words("text"))).alias("term")) if not terms.isEmpty() else texts.select("id", F.lit("").alias("term")).where(F.lit(False))
    own = likely.join(terms, "term").groupBy("id").agg(F.array_join(F.collect_set("term"), "|").alias("terms"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?iu:"), "terms", F.lit(r")(?!\p{L})"))
    found = located(texts.join(own, "id").select("id", matches("text", pattern, TERM).alias("parts")))
    return found.withColumn("term", F.lower("value")).join(terms, "term").select("id", "start", "end", "kind", "action")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", generalise_above: float = 0.85, remove_above: float = 0.95, least_sources: int = 3) -> DataFrame:
    """``docs`` with ``personal_data``: array of (start, rank, end, kind, action), ordered by start, then kind.

    Places count code points, the end is exclusive. Personal data found by its
    form has the action "replace"; revealing words have the kind "term", never
    overlap it, and are to be generalised or removed. Null texts have no
    personal data. A column named ``personal_data`` is replaced.
    """
    texts = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("id"), F.col(text).alias("text"))
    entities = stored(entities_in(texts), "entities")
    terms = term_spans(texts, revealing_terms(entities, texts, generalise_above, remove_above, least_sources))
    every = entities.withColumn("action", F.lit("replace")).select(terms.columns).unionByName(terms)
    rank = F.array_position(F.array(*map(F.lit, [*PATTERNS, TERM])), F.col("kind")).cast("int") - 1
    span = F.struct("start", rank.alias("rank"), "end", "kind", "action")

    def listed(kept: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(kept, span)))

    none = F.array().cast(f"array<{SPAN}>")
    free = F.filter("terms", lambda t: ~F.exists("base", lambda m: (m["start"] < t["end"]) & (t["start"] < m["end"])))
    spans = every.groupBy("id").agg(listed(F.col("kind") != TERM).alias("base"), listed(F.col("kind") == TERM).alias("terms"))
    spans = spans.select(F.col("id").alias("_id"), F.array_sort(F.concat("base", free)).alias("personal_data"))
    rows = docs.drop("personal_data").withColumn("_id", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")))
    return rows.join(spans, "_id", "left").withColumn("personal_data", F.coalesce("personal_data", none)).drop("_id")


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[email]``, and revealing words generalised to ``[term]`` or removed.

    Where two kinds overlap, the one that starts first counts and the other's rest goes with it.
    """
    def write(done: Column, span: Column) -> Column:
        label = F.when(span["action"] == "remove", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        new = F.concat(done["text"], F.substr(F.col(text), done["at"] + 1, span["start"] - done["at"]), label)
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] < done["at"], done["text"]).otherwise(new).alias("text"))

    found = find_personal_data(docs, key, text, **thresholds)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cleaned = F.aggregate("personal_data", start, write, lambda done: F.concat(done["text"], F.substr(F.col(text), done["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("personal_data") > 0, cleaned).otherwise(F.col(text))).select(docs.columns)


def locate_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where: spans as kind:start:end."""
    found = find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("personal_data", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
