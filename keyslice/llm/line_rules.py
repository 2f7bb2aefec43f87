"""Line-level cleaning: remove non-prose lines, then flag documents that lost too much text."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    signum,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from keyslice.functions.literals import nested_literal
from keyslice.llm.measures import add_text_metrics
from keyslice.llm.rows import pin, unwrap_rows, wrap_rows

# Predicate that is true for lines to remove. It is never evaluated on blank lines.
LineRule = Callable[[Column], Column]

# Common website boilerplate in English, French, German and Spanish.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "click here",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
    ),
    *(
        "privacy policy",
        "skip to content",
        "subscribe to our newsletter",
        "terms of service",
    ),
    *("terms of use", "uses cookies", "we use cookies"),
    *(
        "cliquez ici",
        "mentions légales",
        "politique de confidentialité",
        "tous droits réservés",
    ),
    *("utilise des cookies", "utilisons des cookies"),
    *(
        "alle rechte vorbehalten",
        "datenschutzerklärung",
        "hier klicken",
        "nutzungsbedingungen",
    ),
    *("verwenden cookies", "verwendet cookies"),
    *(
        "aviso legal",
        "clic aquí",
        "política de privacidad",
        "todos los derechos reservados",
    ),
    *("utiliza cookies", "utilizamos cookies"),
)
# Substrings shared by several phrases. Phrases without a stem are added to the prefilter in full.
_BOILERPLATE_STEMS = ("cookie", "cli", "gal", "priva", "scri", "serv", "utz")
_PREFILTER_SUBSTRINGS = (
    *_BOILERPLATE_STEMS,
    *(
        p
        for p in BOILERPLATE_PHRASES
        if not any(stem in p for stem in _BOILERPLATE_STEMS)
    ),
)
# If the phrases cover less of a line than this, it is treated as prose that mentions them.
_MIN_BOILERPLATE_RATIO = 0.1
# Rule name reported for lines matched by ``fit_header_footer_rule``.
HEADER_FOOTER_RULE = "frame"
# Latin terminators must precede whitespace or the line end. Those of other scripts match anywhere.
_SENTENCE_END_PATTERN = (
    r"""[.!?…]["'”’“‘»«)\]]*(?:[\s\p{Z}]|$)|[。．｡！？؟۔।॥։።፧။។៕།᠃᙮]"""
)
# Thai and Lao separate sentences with a space rather than punctuation.
_UNPUNCTUATED_SCRIPTS = r"\p{IsThai}\p{IsLao}"


def _contains_any(line: Column, substrings: Iterable[str]) -> Column:
    """Match any substring, as a prefilter that is much cheaper than a regex or a replacement."""
    return reduce(operator.or_, map(line.contains, substrings))


def _has_high_match_density(
    line: Column, pattern: str, characters_per_match: int
) -> Column:
    n_matches = regexp_count(line, lit(pattern))
    return n_matches >= greatest(lit(2), length(line) / characters_per_match)


def is_navigation(line: Column) -> Column:
    """Match menus and breadcrumbs: short items separated by pipes, bullets or arrows."""
    return _contains_any(line, "|•·»›>") & _has_high_match_density(
        line, r"[|•·»›]|\s>\s", 30
    )


def is_boilerplate(line: Column) -> Column:
    """Match cookie, copyright, JavaScript and similar notices of any length."""
    phrases = nested_literal(list(BOILERPLATE_PHRASES), "array<string>")

    def meets_boilerplate_ratio(lowercased: Column) -> Column:
        stripped = aggregate(
            phrases, lowercased, lambda text, phrase: replace(text, phrase)
        )
        remaining = when(
            _contains_any(lowercased, _PREFILTER_SUBSTRINGS), stripped
        ).otherwise(lowercased)
        return octet_length(remaining) <= (1 - _MIN_BOILERPLATE_RATIO) * octet_length(
            line
        )

    # Bind the line to a lambda variable so it is lowercased once rather than once per substring.
    return exists(array(lower(line)), meets_boilerplate_ratio)


def has_noisy_punctuation(line: Column) -> Column:
    """Match lines with a high density of punctuation runs, such as ``!!`` or ``###``."""
    symbol_pattern = "[!?#*$%&~^=+]"
    return line.rlike(symbol_pattern * 2) & _has_high_match_density(
        line, symbol_pattern + "{2,}", 30
    )


def lacks_punctuation(line: Column) -> Column:
    """Match lines with no sentence terminator, unless mostly in a script that does not use one."""
    n_exempt_letters = regexp_count(line, lit(rf"[{_UNPUNCTUATED_SCRIPTS}&&\p{{L}}]"))
    is_exempt = (n_exempt_letters > 0) & (
        2 * n_exempt_letters > regexp_count(line, lit(r"\p{L}"))
    )
    has_period = line.endswith(".") | line.contains(". ")
    return ~has_period & ~line.rlike(_SENTENCE_END_PATTERN) & ~is_exempt


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "noisy_punctuation": has_noisy_punctuation,
    "no_punctuation": lacks_punctuation,
}


def fit_header_footer_rule(
    docs: DataFrame, *, min_fraction: float = 0.002, min_texts: int = 20
) -> LineRule:
    """Fit a language-independent rule that matches the corpus's recurring headers and footers.

    A line matches if it is the first or last line of at least ``min_texts`` distinct multi-line
    texts, and that count is at least ``min_fraction`` of all rows. At most ``2 / min_fraction``
    lines can therefore match. Exact duplicate texts count once, and null and empty texts
    contribute no lines. Empty input gives a rule that matches nothing.
    """
    text = btrim("text", lit("\n"))
    boundary_hashes = array(
        *(xxhash64(substring_index(text, "\n", end)) for end in (1, -1))
    )
    hashed_df = docs.where(text.contains("\n")).select(
        xxhash64("text"), boundary_hashes.alias("edges")
    )
    counts_df = (
        hashed_df.distinct()
        .select(explode("edges").alias("edge"))
        .groupBy("edge")
        .count()
    )
    frequent_rows = counts_df.where(
        col("count") >= max(min_texts, min_fraction * docs.count())
    ).collect()
    return lambda line: xxhash64(line).isin([row.edge for row in frequent_rows])


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    is_frame: LineRule | None = None,
) -> DataFrame:
    """Remove the lines that fail a rule from each text. Blank lines are preserved.

    Adds or replaces these columns:

    - ``clean_text``: the remaining lines. Equals the text if no line fails, and is empty for null.
    - ``failed_lines``: the zero-based ``line_no`` and first failed ``rule`` of each removed line.
    - ``lost_share``: the fraction of line characters removed, or 0 for an empty text.

    The header/footer rule ``is_frame`` is applied first. Its matches are not document content, so
    they are excluded from both the numerator and the denominator of ``lost_share``. A text with
    only headers and footers has a ``lost_share`` of 1.

    Rows are cleaned independently, using built-in expressions and no shuffle.
    """
    rules = {HEADER_FOOTER_RULE: is_frame, **rules} if is_frame else rules

    def evaluate_line(line: Column, line_no: Column) -> Column:
        failed_rule = when(~line.rlike(r"\S"), lit(None).cast("string"))
        for name, predicate in rules.items():
            failed_rule = failed_rule.when(predicate(line), name)
        return struct(
            line_no.alias("line_no"), line.alias("line"), failed_rule.alias("rule")
        )

    def count_content_chars(lines: Column) -> Column:
        content_lines = F.filter(
            lines, lambda item: ~item["rule"].eqNullSafe(HEADER_FOOTER_RULE)
        )
        return aggregate(
            content_lines, lit(0), lambda acc, item: acc + length(item["line"])
        )

    evaluated_df = pin(
        wrap_rows(docs), "row", lines=transform(split("text", "\n"), evaluate_line)
    )
    passed = F.filter("lines", lambda item: item["rule"].isNull())
    failed = F.filter("lines", lambda item: item["rule"].isNotNull())
    removed_fraction = try_divide(
        count_content_chars(failed), count_content_chars(col("lines"))
    )
    return unwrap_rows(
        evaluated_df,
        clean_text=array_join(passed["line"], "\n"),
        failed_lines=transform(failed, lambda item: item.dropFields("line")),
        lost_share=coalesce(removed_fraction, signum(size(failed))),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    is_frame: LineRule | None = None,
    *,
    max_lost_share: float = 0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Clean each text line by line and flag whether the document passes the quality thresholds.

    Adds or replaces the columns from ``add_text_metrics`` and ``clean_lines``, plus:

    - ``base_failed``: the original text has fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent of its words are in repeated n-grams.
    - ``kept``: ``base_failed`` is false and cleaning removed at most ``max_lost_share``.

    A text exactly at a threshold is kept; null and empty texts are not. Each row is evaluated
    independently on its full text, so duplicate rows get the same result and empty input gives
    empty output.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | is_repetitive
    return clean_lines(add_text_metrics(docs), rules, is_frame).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= max_lost_share),
        }
    )
