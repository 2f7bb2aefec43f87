"""Tests for text metrics and line-level quality filtering. All test data is synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, upper

from keyslice.llm.line_rules import (
    BOILERPLATE_PHRASES,
    apply_quality_rules,
    clean_lines,
    fit_header_footer_rule,
)
from keyslice.llm.measures import add_text_metrics
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import in_order, get_physical_plan, rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "A ", "b# ", "é|", "\n", "\r\n", " "]
    records = EDGE_CASE_DOCS + [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(100, 400)
    ]
    actual = rows(
        add_text_metrics(documents(spark, records)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == in_order(
        (doc_id, *brute_force.measures(text)) for doc_id, text in records
    )


def test_each_rule_removes_matching_lines_and_keeps_prose(spark):
    cases = [
        ("Home | Shop | About us | Contact", "navigation"),
        ("Start > Garden > Tools", "navigation"),
        ("The mill stood idle, for x | y was no sum the miller knew.", None),
        ("We use cookies to make this site work.", "boilerplate"),
        ("", None),
        ("WIN!! BIG!! NOW!!", "noisy_punctuation"),
        ("Add to basket", "no_punctuation"),
        ('She asked: "Is it far?"', None),
        ("水车停了。", None),
        ("It ended well. Mostly", None),
        (
            make_random_text(1, 60)
            + " That is what the privacy policy of the mill said.",
            None,
        ),
    ]
    (row,) = clean_lines(
        documents(spark, [(1, "\n".join(line for line, _ in cases))])
    ).collect()
    assert row.failed_lines == [(n, rule) for n, (_, rule) in enumerate(cases) if rule]
    assert row.clean_text == "\n".join(line for line, rule in cases if not rule)
    removed_chars = sum(len(line) for line, rule in cases if rule)
    assert row.lost_share == removed_chars / sum(len(line) for line, _ in cases)


def test_requires_terminal_punctuation_at_any_length_if_script_uses_it(spark):
    # Synthetic low-quality text with no terminal punctuation.
    unpunctuated = make_random_text(2, 60).rstrip(".")
    failing = [unpunctuated, f"{unpunctuated} น้ำ", "水车停了" * 20, "12345 " * 30]
    passing = [
        "กังหันน้ำหยุดแล้ว " * 9 + "ok",
        "ສະບາຍດີ",
        f"„{unpunctuated}.“",
        "چکی رک گئی۔ " * 9,
    ]
    texts = [f"{make_random_text(1, 20)}\n{line}" for line in failing + passing]
    result = apply_quality_rules(documents(spark, enumerate(texts)))
    actual = rows(result, "doc_id", "failed_lines", "lost_share", "kept")
    assert [row[1] for row in actual] == [[(1, "no_punctuation")]] * 4 + [[]] * 4
    assert actual[0][2:] == (len(unpunctuated) / (len(texts[0]) - 1), False)


def test_document_quality_thresholds_are_inclusive(spark):
    unique_words = [f"w{n}." for n in range(40)]
    repeat_template = "a b c d e. {} a b c d e."
    texts = {
        "ten words": " ".join(unique_words[:10]),
        "nine words": " ".join(unique_words[:9]),
        "a fifth repeated": repeat_template.format(" ".join(unique_words)),
        "more repeated": repeat_template.format(" ".join(unique_words[1:])),
        "half lost": " ".join(unique_words[:10]) + "\n" + "x" * 39,
        "more lost": " ".join(unique_words[:10]) + "\n" + "x" * 40,
    }
    result = apply_quality_rules(
        documents(spark, enumerate(texts.values())), max_lost_share=0.5
    )
    assert dict(
        zip(texts, (row[1:] for row in rows(result, "doc_id", "base_failed", "kept")))
    ) == {
        "ten words": (False, True),
        "nine words": (True, False),
        "a fifth repeated": (False, True),
        "more repeated": (True, False),
        "half lost": (False, True),
        "more lost": (False, False),
    }


def test_removes_boilerplate_of_any_length_in_each_language(spark):
    notices = [
        "We use cookies to improve your visit. "
        + make_random_text(1, 30)
        + " See our privacy policy.",
        "Nous utilisons des cookies pour améliorer votre visite.",
        "Diese Seite verwendet Cookies. Mehr dazu in der Datenschutzerklärung.",
        "© Molino Viejo. Todos los derechos reservados.",
    ]
    cleaned = clean_lines(
        documents(spark, enumerate([*notices, " ".join(notices * 9)]))
    )
    assert (
        len(notices[0]) > 200
        and rows(cleaned, "failed_lines") == [([(0, "boilerplate")],)] * 5
    )


def test_removes_recurring_headers_and_footers_without_counting_toward_lost_share(
    spark,
):
    header = make_random_text(1, 40)
    footer = make_random_text(2, 5)
    duplicate_text = f"{make_random_text(3, 20)}\n{make_random_text(4, 20)}"
    texts = [
        f"{header}\n{make_random_text(n, 12)}\n{footer}" for n in range(100, 120)
    ] + [duplicate_text] * 30
    docs = documents(
        spark,
        enumerate([*texts, header, f"{make_random_text(5, 12)}\n{footer}\n", None]),
    )
    result = apply_quality_rules(docs, is_frame=fit_header_footer_rule(docs))
    actual = [
        row[1:] for row in rows(result, "doc_id", "clean_text", "lost_share", "kept")
    ]
    assert actual[:20] == [(make_random_text(n, 12), 0, True) for n in range(100, 120)]
    assert actual[20:50] == [(duplicate_text, 0, True)] * 30
    assert actual[50:] == [
        ("", 1, False),
        (f"{make_random_text(5, 12)}\n", 0, True),
        ("", 0, False),
    ]


def test_failed_lines_and_rejected_documents_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [f"{word} " for word in make_random_text(1, 25).split()] + [
        ". ",
        ".",
        "\n",
        "\n",
        " | ",
        " > ",
    ]
    fragments += ["!!", "### ", '?"', "Click Here", "terms of use"]
    records = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(600)]
    result = apply_quality_rules(
        documents(spark, records), min_words=0, max_repeat_percent=100
    )
    expected = [
        (n, *brute_force.apply_line_rules(text, BOILERPLATE_PHRASES))
        for n, text in records
    ]
    assert rows(result, "doc_id", "failed_lines", "kept") == expected
    assert (
        len({rule for _, failed_lines, _ in expected for _, rule in failed_lines}) == 4
    )


def test_plain_prose_skips_regexp_count_and_replace(spark, monkeypatch):
    for func_name, dtype in (("regexp_count", "int"), ("replace", "string")):
        monkeypatch.setattr(
            F, func_name, lambda line, _, dtype=dtype: raise_error(line).cast(dtype)
        )
    text = "The mill stood idle.\nIs it far? It is. Mostly\nDie Mühle stand still."
    assert rows(clean_lines(documents(spark, [(1, text)])), "clean_text") == [(text,)]


def test_detects_all_phrases_and_symbols_among_null_empty_and_duplicate_rows(spark):
    # The Kelvin sign (U+212A) lowercases to "k".
    phrases = [
        *BOILERPLATE_PHRASES,
        *map(str.upper, BOILERPLATE_PHRASES),
        "Coo\u212aie policy",
    ]
    cases = [(f"So {phrase}.", [(0, "boilerplate")]) for phrase in phrases]
    cases += [
        (f"Up {symbol} Down {symbol} Out.", [(0, "navigation")]) for symbol in "|•·»›>"
    ]
    cases += [
        (f"Up{symbol * 2} Out{symbol}!.", [(0, "noisy_punctuation")])
        for symbol in "!?#*$%&~^=+"
    ]
    cases += [
        ("We serve a cookie.", []),
        ("a>b>c.", []),
        ("3.14", [(0, "no_punctuation")]),
    ]
    cases += [(None, []), ("", []), (" \n\n", [])]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)] * 2)
    expected = [(n, failed_lines) for n, (_, failed_lines) in enumerate(cases)] * 2
    assert rows(clean_lines(docs), "doc_id", "failed_lines") == in_order(expected)


def test_custom_rules_replace_defaults(spark):
    rules = {"shouting": lambda line: line == upper(line)}
    cleaned = clean_lines(documents(spark, [(1, "LOUD\nquiet")]), rules)
    assert rows(cleaned, "clean_text") == [("quiet",)]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "KEPT", "lines", "n_words"
    )
    result = apply_quality_rules(docs)
    assert_passes_columns_through(result, "kept", "n_words")
    assert rows(result, "doc_id", "kept", "clean_text") == in_order(
        (doc_id, bool(brute_force.words(text)), text or "")
        for doc_id, text in EDGE_CASE_DOCS
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert "Exchange" not in get_physical_plan(apply_quality_rules(docs))
