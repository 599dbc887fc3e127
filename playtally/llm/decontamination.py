"""Find documents that hold benchmark questions, also with other numbers, names or units.

Numbers, names and units are *slots*. Replacing them by typed placeholders turns a text into a
template, and the windows of both sides' templates are joined by hash. A match is a leak if it is
word for word, or if the slots are filled consistently: what is the same in the question is the same
in the document, and different names stay different. Only built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.rows import left_join_results, document_key
from playtally.operators.bloom import apply_bloom_filter
from playtally.operators.joins import join_dimensions
from playtally.storage.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# A word, a number with its separators, or a currency, percent or degree sign.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,:/][0-9]++){0,8}|[\p{Sc}%°]"
CAPITALISED = r"^\p{Lu}\p{Ll}"
# English numbers in words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, weight, volume, time and money: their signs, and names that take a plural s.
UNIT_SIGNS = "mm cm km ft mph mg kg lb lbs oz ml $ € £ ¥ % ° percent foot feet inch inches".split()
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ounce pound ton milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro degree
""".split()
UNITS = [*UNIT_SIGNS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
# Words that are capitalised because they open a sentence, and are no names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    find for from given he her his how if in is it its let of on she so suppose that the their then
    there these they this to was we what when where which while who why with you
""".split()


def flag_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_tokens: int = 6
) -> DataFrame:
    """Every row of ``docs``, with whether it is ``contaminated`` by a ``text`` of ``benchmark``.

    Tokens are words and numbers; case, punctuation and white space do not matter. A leak is at
    least one ``window`` of tokens, or a whole shorter item. Items under ``min_tokens`` tokens tell
    nothing and are ignored, and a window that is mostly slots counts only word for word.

    ``leak_kind`` is verbatim, reparameterised or null, ``leaked_windows`` counts the windows and
    ``item_ids`` lists the items. Of several items that share a window, it names the smallest id,
    so that common phrases do not multiply the matches. Null and empty texts match nothing, and
    repeated rows get the same result.
    """
    asked = materialize(_build_benchmark_windows(benchmark, window, min_tokens))
    # At most ``window`` values.
    sizes = [size for (size,) in asked.select("size").distinct().collect()] or [window]
    example = F.min(F.struct("item_id", "item", "at", "values")).alias("example")
    known = materialize(asked.groupBy("digest", "repeats").agg(example).drop("repeats"))
    candidates = materialize(_find_candidate_windows(docs, asked, sizes))
    matches = materialize(join_dimensions(candidates, {"digest": known}, "inner"))
    quoted = matches.where("verbatim").select(
        "key", "at", "example.item_id", "verbatim"
    )
    kind = F.when(F.bool_or("verbatim"), "verbatim").otherwise("reparameterised")
    leaks = materialize(
        quoted.unionByName(_filter_consistent_matches(matches.where("NOT verbatim")))
        .groupBy("key")
        .agg(
            kind.alias("leak_kind"),
            F.array_size(F.collect_set("at")).cast("bigint").alias("leaked_windows"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return left_join_results(docs, document_key(), leaks).withColumns(
        {
            "leaked_windows": F.zeroifnull("leaked_windows"),
            "item_ids": F.nvl("item_ids", F.array()),
            "contaminated": F.isnotnull("leak_kind"),
        }
    )


def _to_template_token(token: Column, value: Column) -> Column:
    """What stands for a token in the template: its slot type, or else its lower-cased ``value``."""
    return (
        F.when(
            F.ascii(value).between(ord("0"), ord("9")) | value.isin(NUMBER_WORDS),
            NUMBER,
        )
        .when(value.isin(UNITS), UNIT)
        .when(
            (token != value) & ~value.isin(SENTENCE_OPENERS) & token.rlike(CAPITALISED),
            NAME,
        )
        .otherwise(value)
    )


def _is_slot(shape: Column) -> Column:
    return shape.isin(NUMBER, NAME, UNIT)


def _tokenize(texts: DataFrame, *kept: Column | str) -> DataFrame:
    """The ``kept`` columns, each text's tokens as ``values``, and its template as ``shapes``.

    A text gets two rows: one to match it ``verbatim``, and one to match its template.
    """
    tokens = F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    return (
        texts.select(*kept, tokens.alias("tokens"))
        .withColumn("values", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("shapes", F.zip_with("tokens", "values", _to_template_token))
        .withColumn("verbatim", F.explode(F.lit([True, False])))
        .drop("tokens")
    )


def _hash_window(start: str, length: Column | int) -> Column:
    compared = F.when(F.col("verbatim"), F.col("values")).otherwise(F.col("shapes"))
    return F.xxhash64("verbatim", F.slice(compared, F.col(start) + 1, length))


def _explode_windows(texts: DataFrame, starts: Column, sizes: Column) -> DataFrame:
    """A row per start and size of a window that fits, with its ``digest`` and its part of lists."""
    lists = [name for name, kind in texts.dtypes if kind.startswith("array")]
    return (
        texts.withColumn("size", F.explode(sizes))
        .withColumn("at", F.explode(starts))
        .where(F.col("at").between(0, F.array_size("shapes") - F.col("size")))
        .withColumn("digest", _hash_window("at", F.col("size")))
        .withColumns({name: F.slice(name, F.col("at") + 1, "size") for name in lists})
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """The items' windows. In a template, ``repeats`` says how far back each slot's value stood."""

    def distance_back(shape: Column, at: Column) -> Column:
        earlier = F.reverse(F.slice("values", 1, at))
        distance = F.array_position(earlier, F.get("values", at))
        return F.when(_is_slot(shape) & ~F.col("verbatim"), distance)

    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    tokenized = _tokenize(items, "item_id", F.xxhash64("text").alias("item"))
    described = tokenized.withColumn("repeats", F.transform("shapes", distance_back))
    size = F.least(F.greatest(F.array_size("shapes"), F.lit(min_tokens)), F.lit(window))
    windows = _explode_windows(
        described, F.sequence(F.lit(0), F.array_size("shapes")), F.array(size)
    )
    mostly_slots = 2 * F.array_size(F.filter("shapes", _is_slot)) > F.col("size")
    return windows.where(F.col("verbatim") | ~mostly_slots)


def _find_candidate_windows(
    docs: DataFrame, asked: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """All windows of the documents that an item has, and few more, found without a shuffle.

    Every window holds a whole *seed*, a shorter run that starts at a multiple of ``stride``. Only
    seeds are hashed and looked up in a filter of the items' seeds, whose size is fixed.
    """
    stride = (min(sizes) + 1) // 2

    def seeds(texts: DataFrame, starts: Column) -> DataFrame:
        placed = texts.withColumn("seed_at", F.explode(starts))
        return placed.withColumn(
            "seed", _hash_window("seed_at", min(sizes) - stride + 1)
        )

    strided = F.sequence(F.lit(0), F.array_size("shapes"), F.lit(stride))
    own = seeds(_tokenize(docs, document_key().alias("key")), strided)
    hits = apply_bloom_filter(own, seeds(asked, F.lit(list(range(stride)))), ["seed"])
    around = F.sequence(F.col("seed_at") - stride + 1, "seed_at")
    return _explode_windows(hits, around, F.lit(sizes)).drop("seed", "seed_at")


def _filter_consistent_matches(matches: DataFrame) -> DataFrame:
    """``key``, ``at`` and ``item_id`` of the matches whose slots are filled consistently.

    The windows that a document shares with an item at one offset are judged together.
    """
    fillings = F.arrays_zip(
        F.col("shapes").alias("shape"),
        F.col("example.values").alias("asked"),
        F.col("values").alias("found"),
    )
    slots = F.filter(fillings, lambda filling: _is_slot(filling.shape))
    offset = (F.col("at") - F.col("example.at")).alias("offset")
    names = F.filter("slots", lambda slot: slot.shape == NAME)
    asked = F.transform("slots", lambda slot: F.concat(slot.shape, slot.asked))
    return (
        matches.groupBy("key", "example.item_id", "example.item", offset, "verbatim")
        .agg(
            F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
            F.collect_set("at").alias("places"),
        )
        .where(_all_distinct(asked) & _all_distinct(names.found))
        .select("key", F.explode("places").alias("at"), "item_id", "verbatim")
    )


def _all_distinct(values: Column) -> Column:
    return F.array_size(F.array_distinct(values)) == F.array_size(values)
