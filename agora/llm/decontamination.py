"""Find benchmark questions in a corpus, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed slots and
all other words into lower case. Windows of consecutive words are joined by
hash with those of the benchmark, both as templates and as they stand. A sum,
a list of names or another window of little but slots is like any other of its
kind as a template, so only its own words find it. Where matching windows have
slots, their values must agree: what is one value in the question must be one
value in the document. A question asked with new values passes this check, and
a chance likeness of phrases does not.

All steps are column expressions. Only windows that match a benchmark window
leave the task that read their document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.storage import saved, small

NUMBER, NAME, UNIT = "0", "1", "2"
#: Words that are units when they follow a number.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "ft", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "ton", "tons", "ounce", "ounces", "pound", "pounds", "lb", "lbs",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "cup", "cups",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent",
)
#: Each pattern and what takes its place, in this order. A name is a capitalised word inside a sentence.
#: The pattern for numbers never steps back, so a list of any length needs no deeper stack.
_RULES = (
    (r"[0-9]++(?:[.,][0-9]++)*+", NUMBER),
    (rf"(?<=\b0 )(?:{'|'.join(UNITS)})\b", UNIT),
    (r"\p{Lu}(?<=[\p{L}\p{N},;] .)\p{Ll}+", NAME),
    (r"[^\p{L}\p{N}\s]+", ""),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s"), "")


def template_words(text_col: str) -> Column:
    """The words of a text as a template; null as an empty text."""
    text = F.coalesce(text_col, F.lit(""))
    for pattern, place in _RULES:
        text = F.regexp_replace(text, pattern, place)
    return _words(F.lower(text))


def _plain_words(text: str | Column) -> Column:
    """The words of a text as they stand, one for each word of its template."""
    edges = r"(?<!\S)[^\p{L}\p{N}\s]+|[^\p{L}\p{N}\s]++(?!\S)"
    return _words(F.regexp_replace(F.coalesce(text, F.lit("")), edges, ""))


def _windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``at`` (first word, from 0) and ``key`` (hash): windows of ``words`` and of ``plain``, from every word on.

    At the end of a text the hash is that of the words left.
    """
    keys = [F.xxhash64(*(F.get(words, F.col("at") + k) for k in range(length)))
            for length in lengths for words in ("words", "plain")]
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    placed = texts.select("*", F.explode(starts).alias("at"))
    return placed.select("*", F.posexplode(F.array(*keys)).alias("form", "key"))


def contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", window: int = 8,
                 least_share: float = 0.5) -> DataFrame:
    """Documents that contain a benchmark item: ``<id_col>, <item_col>, covered_words, item_words``.

    Every window of an item is compared with every window of a document, which
    finds each run of ``window`` equal words; an item with fewer words is one
    window. Windows with at least ``window / 2`` words beside their slots also
    match as templates. An item is reported when windows with consistent slots
    cover ``least_share`` of its words.
    Null and empty texts match nothing. Rows with a repeated id are taken
    together as one document.
    """
    items = benchmark.select(F.col(item_col).alias("item"), template_words(item_text_col).alias("words"),
                             _plain_words(item_text_col).alias("item_values"))
    slots = [NUMBER, NAME, UNIT]
    taken = F.size(F.filter(F.slice("words", F.col("at") + 1, window), lambda word: word.isin(*slots)))
    length = F.least(F.size("words"), F.lit(window))
    keys = saved(
        _windows(items.withColumn("plain", F.transform("item_values", F.lower)), [window])
        .where((F.col("at") + length <= F.size("words")) & ((F.col("form") == 1) | (length - taken >= window / 2)))
        .select("key", "item", F.col("at").alias("item_at"), taken.alias("slots"), F.size("words").alias("item_words"))
        .distinct(), "benchmark-windows")
    lengths = keys.select(F.least("item_words", F.lit(window)).alias("length")).distinct().collect()
    texts = docs.select(F.col(id_col).alias("id"), template_words(text_col).alias("words"),
                        _plain_words(F.lower(text_col)).alias("plain"))
    windows = _windows(texts, sorted(row.length for row in lengths) or [window]).select("id", "at", "key")
    hits = saved(windows.join(small(keys), "key").drop("key"), "benchmark-hits")

    # Matches at the same distance belong to one copy of the item; each copy's slots are checked by themselves.
    copy = ["id", "item", "shift"]
    placed = hits.withColumn("shift", F.col("at") - F.col("item_at"))
    slotted = placed.where(F.col("slots") > 0)
    wanted = saved(slotted.select("id").distinct(), "benchmark-slots")
    values = (docs.select(F.col(id_col).alias("id"), template_words(text_col).alias("found_words"),
                          _plain_words(text_col).alias("values")).join(small(wanted), "id", "left_semi"))
    skipped, first = F.greatest(-F.col("shift"), F.lit(0)), F.greatest(F.col("shift"), F.lit(0))
    pairs = (
        slotted.select(*copy).distinct().join(values, "id").join(items, "item")
        .select(*copy, F.inline(F.arrays_zip(
            F.slice("words", skipped + 1, F.size("words")).alias("word"),
            F.slice("item_values", skipped + 1, F.size("words")).alias("asked"),
            F.slice("found_words", first + 1, F.size("words")).alias("found_word"),
            F.slice("values", first + 1, F.size("words")).alias("found"))))
        .where(F.col("word").isin(*slots) & (F.col("word") == F.col("found_word"))))
    torn = (pairs.groupBy(*copy, "asked").agg((F.min("found") != F.max("found")).alias("torn"))
            .where("torn").select(*copy).distinct())
    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_set("item_at"), lambda at: F.sequence(at, at + (window - 1)))))
    return (
        placed.join(torn, copy, "left_anti").groupBy("id", "item")
        .agg(F.least(F.size(covered), F.first("item_words")).alias("covered_words"),
             F.first("item_words").alias("item_words"))
        .where(F.col("covered_words") >= least_share * F.col("item_words"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "covered_words", "item_words"))
