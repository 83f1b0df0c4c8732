"""Line-first cleaning of documents, with built-in expressions only.

Lines are judged one by one: text without any sentence, text dense with marks, navigation and
boilerplate go. A document that loses too much of its text this way is rejected, as is one that is
very short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are parted by space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
# A sentence ends with one of these, perhaps inside quotes or brackets.
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]]*([\x20\x09-\x0D]|$)"
# The same in other scripts: Armenian, Hebrew, Arabic, Urdu, Syriac, Indic, Tibetan, Burmese, Ethiopic, Khmer,
# Mongolian, and the small, half and full width forms of East Asia. Apart, as few lines need the longer list.
OTHER_SENTENCE_END = (
    r"[\u0589\u055C\u055E\u05C3\u061B\u061D-\u061F\u06D4\u0700-\u0702\u0964\u0965\u0DF4\u0F0D-\u0F12\u104A\u104B"
    r"\u1362\u1364-\u1368\u17D4-\u17D6\u1803\u1809\u2047-\u2049\uFE52\uFE54-\uFE57\uFF0E\uFF1A\uFF1B\uFF61。！？]"
    r"[\p{Pe}\p{Pf}\p{Pi}\"']*([\x20\x09-\x0D\u3000]|$)"
)
# Thai and Lao have no sign for the end of a sentence.
WITHOUT_END = r"[\p{IsThai}\p{IsLao}]"
# Runs of symbols, and exclamation or question marks in a row.
MARKS = r"[#*$%&|<>]{2,}|[!?]{2,}"
# Signs that part the entries of menus and breadcrumbs.
SEPARATORS = r"(^|[\x20\x09-\x0D])[|>»·•/](?=[\x20\x09-\x0D]|$)"
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under|©|\bcookies?\b|privacy policy|terms of (use|service)"
    r"|\bjavascript\b|click here|sign (in|up)\b|subscribe|read more|share (this|on)\b"
)
# Boilerplate phrases count in lines of at most so many characters; longer ones are prose.
SHORT = 200
WINDOW = 8


def clean_lines(docs: DataFrame, max_lost: float = 0.5, min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """``docs`` with measures of each text, its ``cleaned`` text, and ``kept``.

    Added: ``n_words``, ``word_chars`` (characters within words), ``n_symbols``, ``n_dup_lines`` (lines
    with words that equal an earlier one), ``n_repeat_words`` (words in runs of eight that occur twice
    or more in the text), ``base_failed`` (under ``min_words`` words, or over ``max_repeated`` of them
    repeated), ``cleaned`` and ``kept``. A document is kept if it passes both and its failing lines
    hold ``max_lost`` of its characters at most. Null text has no words, a null ``cleaned`` and is not
    kept; the same holds for empty text, whose ``cleaned`` is empty. Input columns with the name of an
    added one are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        text.alias("text"),
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"),
    ).withColumn("n_words", F.size("words").cast("long"))
    rows = _with_repeats(rows).withColumn("good", F.filter("lines", lambda x: ~_fails(x)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words"))
    little = _characters("good") >= (1 - max_lost) * _characters("lines")
    added = {
        "n_words": F.col("n_words"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.col("n_repeat_words"),
        "base_failed": failed,
        "cleaned": F.when(F.col("row.text").isNotNull(), F.array_join("good", "\n")),
        "kept": ~failed & little,
    }
    own = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added]
    # As one generated row each: a filter on the result then never moves into the steps above, where
    # the planner would repeat them for every element of an array.
    return rows.select(F.inline(F.array(F.struct(*own, *[c.alias(k) for k, c in added.items()]))))


def _characters(lines: str) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + F.length(x))


def _fails(line: Column) -> Column:
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return (
        ~(line.rlike(SENTENCE_END) | line.rlike(OTHER_SENTENCE_END) | _without_end(line))
        | (line.rlike(MARKS) & (3 * F.regexp_count(line, F.lit(MARKS)) > words))
        | (line.rlike(SEPARATORS) & (4 * F.regexp_count(line, F.lit(SEPARATORS)) > words))
        | ((F.length(line) <= SHORT) & line.rlike(BOILERPLATE))
    )


def _without_end(line: Column) -> Column:
    """Whether a third of the line or more is in a script without sentence ends."""
    return line.rlike(WITHOUT_END) & (3 * F.regexp_count(line, F.lit(WITHOUT_END)) >= F.length(line))


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words covered by a run of eight words that the text holds again.

    Each run becomes one number, its hash above and its place below, as wide as the text needs; after
    sorting, equal runs are neighbours. The work per text grows with n log n of its words.
    """
    run = ", ".join(f"get(codes, CAST(i AS INT) + {k - 1})" for k in range(WINDOW))
    rows = rows.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)))
    bits = "CAST(ceil(log2(n_words + 1)) AS INT)"
    rows = rows.withColumn("bits", F.expr(bits)).withColumn("runs", F.expr(f"""
        sort_array(transform(
            sequence(1L, greatest(n_words - {WINDOW - 1}, 1L)), i -> shiftleft(xxhash64({run}), bits) | (i - 1)))"""))
    rows = rows.withColumn("next", F.expr("slice(runs, 2, size(runs) - 1)"))
    same = "zip_with(runs, next, (a, b) -> IF(shiftrightunsigned(a, bits) = shiftrightunsigned(b, bits), {} & (shiftleft(1L, bits) - 1), NULL))"
    # Few texts hold a run twice, so the second of each pair is looked for only there.
    rows = rows.withColumn("firsts", F.expr(f"array_compact({same.format('a')})"))
    rows = rows.withColumn("places", F.expr(
        f"IF(size(firsts) = 0, firsts, sort_array(array_distinct(concat(firsts, array_compact({same.format('b')})))))"
    ))
    gaps = f"zip_with(places, slice(places, 2, greatest(size(places) - 1, 0)), (a, b) -> least(coalesce(b - a, {WINDOW}), {WINDOW}))"
    return rows.withColumn("n_repeat_words", F.expr(f"aggregate({gaps}, 0L, (n, x) -> n + x)")).drop("codes", "bits", "runs", "next", "firsts", "places")
