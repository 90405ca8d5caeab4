"""Tests for the secret and license scans. All credentials are fake."""

import random
import string

import pytest

from lotline.llm.license_scan import compute_idf_weights
from lotline.llm.secret_scan import find_secrets, fit_randomness
from tests.comparing import column

IDENTIFIERS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNS",
    "MAXIMUM_RETRY_ATTEMPTS_EXCEEDED",
    "internationalization",
    "usr/local/share/applications",
    "quarterly-report-2024-03-31",
    "convertUtf8ToUtf16String",
    "12345678901234567890123",
]


def test_detects_only_known_patterns_without_training_samples(table, documents):
    model = fit_randomness(
        table("sample string, is_random boolean", (None, True), ("x", None), ("", True))
    )
    secrets = column(
        find_secrets(documents("Zq8Xv2Lk9Pw4Rt7Yb1Nm6 token=" + "a1" * 12), model),
        "secrets",
    )
    assert secrets == [[("assign", 22, 52), ("hex", 28, 52)]]


def test_idf_weights_use_document_frequency_not_term_frequency(documents):
    weights = compute_idf_weights(documents("the the MIT", "The", None))
    assert [weights[word] for word in ("the", "mit", "apache")] == pytest.approx(
        [1.2877, 1.6931, 2.3863], abs=1e-4
    )
