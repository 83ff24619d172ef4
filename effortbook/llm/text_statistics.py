"""Text quality statistics, computed in Spark SQL without a shuffle."""

from effortbook.functions.sql import literal
from effortbook.llm.frames import let
from effortbook.llm.words import WORD_PATTERN, extract_words

_SYMBOL_PATTERN = literal(r"[#*$%&|<>]")
_UPPERCASE_PATTERN = literal(r"\p{Lu}")

# Minimum number of words for a passage to count as repeated.
REPEAT_NGRAM_SIZE = 8


def _count_repeated_words(hashes: str) -> str:
    """Return a SQL expression that counts the words covered by duplicate n-grams, given the word `hashes`.

    Sorting n-grams by hash makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """
    is_duplicate = "windows[get(places, i - 1)] = windows[place] OR windows[get(places, i + 1)] = windows[place]"
    newly_covered = (
        f"(place, i) -> least(place - get(repeated, i - 1), {REPEAT_NGRAM_SIZE})"
    )
    covered_count = let(
        f"aggregate(transform(repeated, {newly_covered}), 0, (total, added) -> total + added)",
        places="sort_array(transform(windows, (hash, place) -> struct(hash, place))).place",
        repeated=f"sort_array(filter(places, (place, i) -> {is_duplicate}))",
    )
    hash_args = ", ".join(
        f"{hashes}[i + {offset}]" for offset in range(REPEAT_NGRAM_SIZE)
    )
    ngrams = f"transform(sequence(0, size({hashes}) - {REPEAT_NGRAM_SIZE}), i -> xxhash64({hash_args}))"
    repeated_count = let(
        f"IF(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
        windows=ngrams,
    )
    return f"IF(size({hashes}) <= {REPEAT_NGRAM_SIZE}, 0, {repeated_count})"


def text_statistics(text: str) -> str:
    """Return a SQL expression for a struct of counts over the full `text`. All counts are 0 for null input.

    - `n_words`, `word_chars`: words and the code points they contain
    - `n_symbols`, `n_capitals`: characters in `#*$%&|<>` and uppercase letters
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words in a repeated n-gram of `REPEAT_NGRAM_SIZE` words, including its first occurrence
    - `n_stutters`: words identical to the previous word
    """
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(whole, {_SYMBOL_PATTERN})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("hashes"),
        "n_capitals": f"regexp_count(whole, {_UPPERCASE_PATTERN})",
        "n_stutters": "size(filter(hashes, (hash, i) -> hash = get(hashes, i - 1)))",
    }
    return let(
        f"struct({', '.join(f'CAST({expr} AS long) AS {name}' for name, expr in count_exprs.items())})",
        whole=f"coalesce({text}, '')",
        words=extract_words("whole"),
        hashes="transform(words, word -> xxhash64(word))",
        lines=f"filter(split(whole, '\\n'), line -> line RLIKE {WORD_PATTERN})",
    )
