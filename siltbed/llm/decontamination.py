"""Detect benchmark contamination in pure Spark SQL, even when numbers, names or units differ.

A text's *template* is its case-normalized words with a typed placeholder in each *slot*: a number,
unit, capitalised name or gendered pronoun. Sliding windows (n-grams) of both the template and the
literal words are hashed and joined against the benchmark's. Windows that match one item at a similar
shift form a passage. A passage is reported if it is long enough and fills the item's slots
consistently: equal values in the item stay equal in the passage, and distinct names stay distinct.
A long verbatim quotation is always reported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltbed.llm.cluster import CheckpointStore, with_join_hint, column, exclude_ids
from siltbed.operators.joins import prefilter_by_keys

_WORD_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+"
_DOCUMENT_KEY = ["doc_id", "doc_version"]
_ITEM_KEY = ["item_id", "item_version"]
_MAX_DRIFT = 3

# English number words, units, gendered pronouns, and sentence openers that are not names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
""".upper().split()
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees percent degree degrees celsius fahrenheit
    watt watts volt volts joule joules calorie calories kb mb gb
""".upper().split()
PRONOUNS = "he him his himself she her hers herself".upper().split()
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    find for from given he her his how if in is it its let of on she since so solve suppose that the
    their then there these they this to was we what when where which while who why will with you
""".upper().split()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 6,
    min_words: int = 13,
    min_consistency: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return the longest matching passage for each document and benchmark item it contains.

    The columns are ``doc_id``, ``item_id``, ``first_word`` (0-based index in the document),
    ``n_matched``, ``n_item_words``, ``n_changed`` (slot values that differ) and ``consistency``
    (the fraction of non-conflicting slot bindings). A passage's matching windows must cover
    ``min_words`` words, or all of a shorter item. Case, punctuation and whitespace are ignored.

    Slots alone would match any numeric table, so a passage that is not a quotation must contain at
    least ``window_size / 2`` non-slot words, in any position, or one if it matches the whole item.

    Null or empty texts, items shorter than ``window_size`` words and rows with a null id never
    match. Duplicate rows count once, ties on length go to the earliest passage, and extra columns
    are ignored.
    """
    checkpoints = CheckpointStore(docs.sparkSession, "leaks")
    docs = _select_versioned_texts(docs, id_col, text_col, "doc")
    items = _normalize_texts(
        _select_versioned_texts(
            benchmark, item_id_col, item_text_col, "item"
        ).distinct()
    )
    items = checkpoints.save(
        items.withColumn("n_needed", F.least(F.lit(min_words), F.size("words")))
    )

    is_blank = f"is_template AND size(array_compact(slice(slots, at + 1, {window_size}))) = {window_size}"
    item_windows = _build_window_keys(items, window_size).withColumn(
        "is_blank", F.expr(is_blank)
    )
    item_windows = checkpoints.save(
        item_windows.selectExpr(
            "key", *_ITEM_KEY, "at AS item_at", "n_needed", "is_blank"
        )
    )
    doc_windows = _build_window_keys(_normalize_texts(docs), window_size).select(
        *_DOCUMENT_KEY, "at", "key", "is_template"
    )
    matched_windows = checkpoints.save(
        doc_windows.join(with_join_hint(item_windows.select("key")), "key", "left_semi")
    )
    passages = checkpoints.save(
        _passages(
            _match_windows(
                matched_windows, item_windows, window_size, min_words, checkpoints
            ),
            window_size,
        )
    )

    candidate_docs = _normalize_texts(
        prefilter_by_keys(docs, passages, ["doc_id"], passages.count())
    )
    has_enough_literals = (
        f"2 * n_plain >= {window_size} OR (n_plain > 0 AND n_matched = n_item_words)"
    )
    verified = _with_slot_checks(
        passages.join(items, _ITEM_KEY)
        .where("size(pairs) >= n_needed")
        .join(
            candidate_docs.selectExpr("doc_id", "doc_version", "words AS found"),
            _DOCUMENT_KEY,
        )
    ).where(
        f"(consistency >= {min_consistency} AND ({has_enough_literals})) OR is_quotation"
    )
    metrics = F.struct(
        "first_word", "n_matched", "n_item_words", "n_changed", "consistency"
    )
    best = F.min(F.struct(-F.col("n_matched"), metrics.alias("facts")))["facts"].alias(
        "best"
    )
    return (
        verified.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose id is flagged by :func:`find_contamination`, preserving all columns."""
    matches = find_contamination(docs, benchmark, id_col=id_col, text_col=text_col)
    contaminated_ids = CheckpointStore(docs.sparkSession, "leaked").save(
        matches.select("doc_id").distinct()
    )
    return exclude_ids(docs, id_col, contaminated_ids)


def _select_versioned_texts(
    df: DataFrame, id_col: str, text_col: str, kind: str
) -> DataFrame:
    """Select non-null ids and their text, with a version hash to distinguish rows sharing an id."""
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    return df.where(column(id_col).isNotNull()).select(
        column(id_col).alias(f"{kind}_id"),
        F.xxhash64(text).alias(f"{kind}_version"),
        text.alias("text"),
    )


def _normalize_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with uppercased ``words`` and their ``slots`` (null for non-slot words)."""

    def classify_slot(raw_word: Column, word: Column) -> Column:
        is_name = raw_word.rlike(r"\A\p{Lu}.*\p{Ll}") & ~word.isin(SENTENCE_OPENERS)
        is_numeric = (raw_word == word) & word.rlike(r"\A\p{N}")
        return (
            F.when(is_numeric | word.isin(NUMBER_WORDS), "<number>")
            .when(word.isin(UNITS), "<unit>")
            .when(word.isin(PRONOUNS), "<pronoun>")
            .when(is_name, "<name>")
        )

    return (
        texts.withColumn(
            "written", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
        )
        .withColumn("words", F.transform("written", lambda word: F.upper(word)))
        .withColumn("slots", F.zip_with("written", "words", classify_slot))
        .drop("text", "written")
    )


def _build_window_keys(normalized: DataFrame, window_size: int) -> DataFrame:
    """Emit two rows per position ``at``, with the literal and the template window's hash ``key``."""
    key_exprs = [
        f"xxhash64({', '.join(f'{hash_col}[at + {offset}]' for offset in range(window_size))})"
        for hash_col in ("plain", "template")
    ]
    return (
        normalized.selectExpr(
            "*",
            "transform(words, word -> xxhash64(word)) AS plain",
            "zip_with(slots, words, (slot, word) -> xxhash64(coalesce(slot, word))) AS template",
        )
        .selectExpr(
            "*",
            f"explode(if(size(plain) < {window_size}, NULL, sequence(0, size(plain) - {window_size}))) AS at",
        )
        .selectExpr(
            "*", f"{key_exprs[0]} AS plain_key", f"{key_exprs[1]} AS template_key"
        )
        .selectExpr("*", "posexplode(array(plain_key, template_key)) AS (form, key)")
        .withColumn("is_template", F.col("form") == 1)
    )


def _match_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    window_size: int,
    min_words: int,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Join document windows to item windows, using prefix filtering to prune candidate pairs.

    An item's most frequent windows are flagged ``is_stock`` as long as together they cover too few
    words for a passage. Every passage must then include a rarer window, so frequent ones are looked
    up only in documents that a rarer one matched. This avoids a join explosion on common phrases.

    A slot-only window (``is_blank``) matches a numeric table at every shift, so it is looked up only
    at shifts where other windows matched. Slot-only windows rank first because the words they cover
    could complete a passage that otherwise has only frequent windows.
    """
    # Each position has at most two windows, so a full frame always covers enough words.
    order_by = F.desc("is_blank"), F.desc("count"), "item_at", "key"
    prefix_frame = (
        Window.partitionBy(_ITEM_KEY).orderBy(*order_by).rowsBetween(-2 * min_words, 0)
    )
    spans = F.collect_list(
        F.expr(f"sequence(item_at, item_at + {window_size - 1})")
    ).over(prefix_frame)
    is_frequent = F.size(F.array_distinct(F.flatten(spans))) < F.col("n_needed")
    flagged = item_windows.join(doc_windows.groupBy("key").count(), "key").withColumn(
        "is_stock", is_frequent
    )
    flagged = with_join_hint(checkpoints.save(flagged.drop("n_needed", "count")))
    slot_only = flagged.where("is_blank")
    with_literals = flagged.where("NOT is_blank")

    rare_hits = doc_windows.join(with_literals.where("NOT is_stock"), "key")
    frequent_probes = (
        rare_hits.select(*_DOCUMENT_KEY, *_ITEM_KEY)
        .distinct()
        .join(with_literals.where("is_stock"), _ITEM_KEY)
    )
    hits = rare_hits.unionByName(
        frequent_probes.join(doc_windows, [*_DOCUMENT_KEY, "key"])
    )

    shifts = hits.selectExpr(
        *_DOCUMENT_KEY, *_ITEM_KEY, "at - item_at AS shift"
    ).distinct()
    slot_probes = (
        shifts.join(slot_only, _ITEM_KEY)
        .withColumn("at", F.expr("item_at + shift"))
        .drop("shift")
    )
    return hits.unionByName(
        slot_probes.join(doc_windows, [*_DOCUMENT_KEY, "key", "at"])
    )


def _passages(hits: DataFrame, window_size: int) -> DataFrame:
    """Group hits into passages whose ``pairs`` map matched item words to document positions.

    The alignment may drift by a few words, such as when a surname is added to a name. If a
    repetitive item matches at several shifts, each word uses the shift with the most hits.
    """
    match_key = [*_DOCUMENT_KEY, *_ITEM_KEY]
    by_shift = Window.partitionBy(match_key).orderBy("shift")
    drift = F.col("shift") - F.lag("shift").over(by_shift)

    def collect_positions(condition: str) -> Column:
        starts = f"collect_set(item_at) FILTER (WHERE {condition})"
        spans = (
            f"transform({starts}, start -> sequence(start, start + {window_size - 1}))"
        )
        return F.expr(f"array_distinct(flatten({spans}))")

    return (
        hits.groupBy(*match_key, (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            collect_positions("true"),
            collect_positions("NOT is_template"),
            F.count("*"),
        )
        .toDF(*match_key, "shift", "matched", "quoted", "n_hits")
        .withColumn("opens", drift > _MAX_DRIFT)
        .withColumn("passage", F.count_if("opens").over(by_shift))
        .selectExpr("*", "explode(matched) AS item_at")
        .groupBy(*match_key, "passage", "item_at")
        .agg(
            F.expr("item_at + max(struct(n_hits, shift)).shift AS at"),
            F.expr("bool_or(array_contains(quoted, item_at)) AS is_quoted"),
        )
        .groupBy(*match_key, "passage")
        .agg(
            F.expr("collect_list(struct(item_at, at)) AS pairs"),
            F.expr("count_if(is_quoted) AS n_quoted"),
        )
    )


def _with_slot_checks(passages: DataFrame) -> DataFrame:
    """Compute match metrics and slot binding consistency for each passage.

    A binding pairs a slot's value in the item with its value in the document. Pronouns are
    excluded because "her" can validly map to both "him" and "his".
    """
    bindings = """array_distinct(transform(
        filter(pairs, pair -> slots[pair.item_at] <> '<pronoun>'),
        pair -> named_struct(
            'slot', slots[pair.item_at], 'was', words[pair.item_at], 'now', found[pair.at])))"""
    split_values = "size(bindings) - size(array_distinct(bindings.was))"
    merged_names = "size(names) - size(array_distinct(names.now))"
    conflict_rate = f"({split_values} + {merged_names}) / greatest(size(bindings), 1)"
    return (
        passages.selectExpr("*", f"{bindings} AS bindings")
        .selectExpr(
            "*", "filter(bindings, binding -> binding.slot = '<name>') AS names"
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "array_min(pairs.at) AS first_word",
            "size(pairs) AS n_matched",
            "size(filter(pairs, pair -> slots[pair.item_at] IS NULL)) AS n_plain",
            "size(words) AS n_item_words",
            "size(filter(bindings, binding -> binding.was <> binding.now)) AS n_changed",
            f"greatest(0, round(1 - {conflict_rate}, 6)) AS consistency",
            "n_quoted >= n_needed AS is_quotation",
        )
    )
