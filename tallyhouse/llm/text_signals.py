"""Text quality signals, computed per row with Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def compute_text_signals(text: Column) -> Column:
    """Return a struct of quality signal counts for a non-null text.

    - ``n_words``: runs of characters other than ASCII whitespace; ``word_chars``: the code points in them
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by any word trigram that occurs more than once
    """

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL, "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in signals.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. For speed, sort by hash first and compare text only where hashes match."""

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]

    def pack_hash_and_offset(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def to_trigram_struct(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_offset
    )
    candidates = _filter_duplicate_entries(
        packed_keys, lambda key: F.shiftright(key, 32)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, to_trigram_struct), lambda entry: entry["words"]
    )
    positions = F.flatten(
        F.transform(
            duplicates, lambda entry: F.sequence(entry["start"], entry["start"] + 2)
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose key occurs more than once. ``key_fn`` must return a prefix of the entry's sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key = key_fn(F.get(sorted_entries, i - 1))
            next_key = key_fn(F.get(sorted_entries, i + 1))
            return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_adjacent_duplicates)
