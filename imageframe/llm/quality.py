"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger keeps what was
measured and one bit for each failed rule; a policy is a named set of bits, so
trying another policy, or leaving a rule out, needs no second look at a text.
Everything here is an SQL expression over one row, and texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as a character class of regular expressions.
BLANK = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: Rule name -> condition on the measurements under which it fails.  A rule's bit is its place here; append only.
RULES = {
    "too_short": "n_words < 50",
    "repeats_itself": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "too_long": "n_words > 100000",
}

#: Policy version -> the rules that reject a document.
POLICIES = {
    "base": ("too_short", "repeats_itself"),
    "v1": ("too_short", "repeats_itself", "many_symbols"),
    "v2_strict": ("too_short", "repeats_itself", "many_symbols", "repeated_lines", "odd_word_length", "too_long"),
}


def bits(rules) -> int:
    """The bits of some rules, as one number."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses it for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are compared by their 64-bit hashes.  Sorting the hashes brings
    equal ones together; sorting the places of those turns the count of words
    into a sum over neighbours.
    """

    def covered(places: Column) -> Column:
        # Places ascend; each adds the words up to the next one, three at most.
        following = F.concat(F.slice(places, F.lit(2), F.greatest(F.size(places) - 1, F.lit(0))), F.array(F.lit(2**31 - 1)))
        words = F.zip_with(places, following, lambda a, b: F.least(b - a, F.lit(3)))
        return F.when(F.size(places) == 0, F.lit(0)).otherwise(F.aggregate(words, F.lit(0), lambda total, x: total + x))

    def repeated(windows: Column) -> Column:
        own = lambda i: F.get(windows, i)["hash"]
        return F.filter(
            F.transform(windows, lambda x, i: F.when((x["hash"] == own(i - 1)) | (x["hash"] == own(i + 1)), x["place"])),
            lambda place: place.isNotNull(),
        )

    def windows(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - 3)
        # A line break cannot be part of a word.
        text = lambda i: F.concat_ws("\n", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        return F.sort_array(F.transform(places, lambda i: F.struct(F.xxhash64(text(i)).alias("hash"), i.alias("place"))))

    found = _let(windows(words), lambda x: _let(F.sort_array(repeated(x)), covered))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(found)


def measure(text: Column) -> Column:
    """A struct of measurements; null counts as a text without words.

    Words are runs of anything but ASCII white space, and lines are those
    between line breaks that hold a word.  ``n_dup_lines`` counts lines equal
    to an earlier one, ``n_repeat_words`` words in three-word windows that
    occur twice or more.
    """
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            _let(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("bigint").alias("all"),
                    (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("repeated"),
                ),
            ).alias("lines"),
            _words_in_repeated_windows(words).cast("bigint").alias("n_repeat_words"),
        )

    return _let(F.filter(F.split(text, f"[{BLANK}]+"), lambda w: w != ""), of_words)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, with ``ledger``: measurements and ``failed`` bits."""
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    rows = docs.select(F.struct(*docs.columns).alias("row"), measure(F.col("text")).alias("m"))
    rows = rows.select(
        "row", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_repeat_words",
        F.col("m.lines.all").alias("n_lines"), F.col("m.lines.repeated").alias("n_dup_lines"),
    )
    failed = sum(
        (F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())), F.lit(0)
    )
    ledger = F.struct(*names, failed.cast("bigint").alias("failed"))
    return rows.select("row", ledger.alias("ledger")).select(*(F.col(f"row.{c}") for c in docs.columns), "ledger")


def passes(failed: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept by a policy."""
    return failed.bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def rule_ablation(failed: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: one row for each, from the column ``failed`` alone.

    ``rejected`` counts documents that fail the rule, ``only_by_it`` those that
    would be kept without it.
    """
    mask = bits(POLICIES[policy])
    # At most one row for each set of bits, so the rest is small.
    sets = failed.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).alias("bit")) for r in POLICIES[policy])))
    return (
        sets.select("bits", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_by_it"),
        )
    )
