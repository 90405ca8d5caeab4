"""Tests for the quality rules, classifier, URL filter and decontamination. All pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from lotline.llm.additive_model import BoostingConfig, fit_additive_model
from lotline.llm.decontamination import OverlapConfig, find_contamination
from lotline.llm.line_rules import clean_lines
from lotline.llm.url_reputation import (
    UrlRule,
    compute_host_reputations,
    classify_urls,
    generate_weak_labels,
)
from tests.comparing import assert_rows, column


def test_line_rules_remove_matches_and_keep_near_misses(documents):
    failing_lines = [
        "Accept Cookies to go on.",
        "Home | World news | Contact.",
        "Shop » Shoes » Red",
        "BUY!! NOW!!",
        "Share",
    ]
    passing_lines = [
        "Of.",
        "",
        'She said: "It costs $5 & tax."',
        "これはペンです。",
        "Either this long clause holds | or that long clause holds | or neither of them does.",
        "The court found that the privacy policy "
        + "was much too long and " * 8
        + "void.",
    ]
    cleaned_df = clean_lines(documents("\n".join(failing_lines + passing_lines)))
    count_columns = "n_boilerplate_lines", "n_navigation_lines", "n_punctuation_lines"
    assert_rows(
        cleaned_df.select("clean_text", *count_columns),
        [("\n".join(passing_lines), 1, 2, 2)],
    )


def test_loss_threshold_allows_exactly_thirty_percent(documents):
    cleaned_df = clean_lines(
        documents(
            "x" * 30 + "\n" + "y" * 69 + ".", "x" * 31 + "\n" + "y" * 68 + ".", None
        )
    )
    assert_rows(
        cleaned_df.select("lost_share", "lost_too_much"),
        [(0.3, False), (0.31, True), (0.0, False)],
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > -0.2)).astype(float)

    def held_out_accuracy(model) -> float:
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    baseline_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    )
    assert (
        held_out_accuracy(baseline_model) < 0.8
        and held_out_accuracy(pairwise_model) > 0.93
        and pairwise_model.terms[-1].features == (1, 3)
    )


def labelled(host: str, bad_count: int, page_count: int) -> list[tuple]:
    return [(f"https://{host}/{page}", page < bad_count) for page in range(page_count)]


def test_hosts_with_few_samples_inherit_domain_reputation(table):
    url_labels = [
        row for n in range(8) for row in labelled(f"s{n}.farm.co.uk", 29 - n % 3, 30)
    ]
    url_labels += [
        row for n in range(8) for row in labelled(f"s{n}.paper.co.uk", n % 4, 30)
    ]
    url_labels += (
        labelled("unlucky.paper.co.uk", 1, 1)
        + labelled("hacked.paper.co.uk", 190, 200)
        + [(None, None)]
    )
    expected_verdicts = {
        "http://new.farm.co.uk/": "block",
        "http://new.farm.co.uk/about": "allow",
        "http://new.paper.co.uk/": "allow",
        "http://unlucky.paper.co.uk/": "allow",
        "http://me@HACKED.paper.co.uk.:8080/": "block",
        "http://unknown.test/": "allow",
    }
    rules = [UrlRule("allow", "farm.co.uk", "/about")]
    classified_df = classify_urls(
        table("url string", *expected_verdicts),
        table("url string, bad boolean", *url_labels),
        rules,
    )
    assert_rows(classified_df.select("url", "verdict"), expected_verdicts.items())


def test_single_page_posterior_matches_manual_calculation(table):
    reputations_df = compute_host_reputations(
        table("host string", "b.x.org"),
        table("url string, bad boolean", ("a://a.x.org", True)),
    )
    # The global rate is 2/3; the estimate then moves halfway to 1 at each level: suffix, domain and host.
    expected = [("a.x.org", "x.org", 23 / 24), ("b.x.org", "x.org", 11 / 12)]
    assert_rows(reputations_df.select("host", "domain", "bad_rate"), expected)


def test_weak_labels_use_url_and_visible_text(table):
    article = "<nav>a | b | c | d | e | f</nav><script>if (a<b) {}</script><p>Fish &amp; chips&nbsp;are good.<br>"
    pages = [
        ("a://x.org", article),
        ("a://free-casino.org", None),
        ("a://y.org", "<p>a | b | c"),
        ("a://z.org", None),
    ]
    assert column(
        generate_weak_labels(table("url string, html string", *pages)), "bad"
    ) == [False, True, True, None]


@pytest.mark.parametrize(
    "min_containment, hits",
    [(1.0, [10, 0, 0, 0]), (0.8, [10, 10, 0, 0]), (0.7, [10, 10, 10, 0])],
)
def test_lower_containment_extends_prefix_without_missing_matches(
    table, documents, min_containment, hits
):
    # The replaced words are the rarest, so the prefix must be long enough to include one of the shared words.
    docs_df = documents(
        "- x a b c d e f g h i j y",
        "? ? x x c d e f g h i j",
        "x x x d e f g h i j",
        "c d e f g h i j",
    )
    benchmark_df = table(
        "item_id int, text string",
        (10, "A b c d e f g h i j"),
        (9, "a b c d e f g h i j."),
        (None, "y"),
    )
    results = find_contamination(
        docs_df,
        benchmark_df,
        OverlapConfig(shingle_words=1, min_containment=min_containment),
    ).collect()
    results.sort(key=lambda row: row.doc_id)
    assert [row.n_hit for row in results] == [hits[0] + 1, *hits[1:]]
    assert results[0].spans == [(1, 12)] and results[0]["items"] == ["10", "9"]


def test_md5_collision_does_not_affect_contamination_flags(table, documents):
    # A published MD5 collision pair.
    colliding_texts = [
        f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
        for letter in "AE"
    ]
    docs_df = documents(*colliding_texts)
    assert len(set(column(docs_df, F.md5("text")))) == 1
    result_df = find_contamination(
        docs_df, table("item_id int, text string", (1, colliding_texts[0]))
    )
    assert_rows(result_df.select("doc_id", "contaminated"), [(0, True), (1, False)])
