"""Tests for the geocoding job, using a fake geocoder that logs each request to a file."""

import time
from itertools import pairwise

import pytest

from tests.support import create_df, landed, rows
from tillbook.jobs import geocoding
from tillbook.operators.geography import PostalDirectory, postal_keys
from tillbook.sources.store import Store


def create_postal_codes_df(spark, *codes):
    return create_df(
        spark,
        "postal_code string, country_code string",
        *((code, "SK") for code in codes),
    )


@pytest.fixture
def log(tmp_path):
    return tmp_path / "requests.log"


@pytest.fixture
def geocoder(log):
    def fake_geocode(country, code, timeout):
        with log.open("a") as file:
            file.write(f"{time.time()} {code}\n")
        if code == "error":
            raise ConnectionError
        if code == "hangs":
            time.sleep(timeout * 5)
        return f"{country} {code}"

    return fake_geocode


def read_request_log(log):
    return sorted(
        (float(ts), code) for ts, code in map(str.split, log.read_text().splitlines())
    )


def test_failures_are_cached_and_retried_only_on_request(
    spark, store_dir, geocoder, log
):
    def fetch(*codes, retry_failures=False):
        codes_df = create_postal_codes_df(spark, *codes)
        limits = geocoding.GeocoderLimits(pause=0, timeout=2)
        return geocoding.fetch_responses(
            codes_df, geocoder, store_dir, limits, retry_failures
        )

    fetch("1", "1", "error", "hangs")
    assert rows(fetch("1", "2", "error"), "postal_code answered body") == [
        ("1", True, "SK 1"),
        ("2", True, "SK 2"),
        ("error", False, None),
        ("hangs", False, None),
    ]
    assert sorted(code for _, code in read_request_log(log)) == [
        "1",
        "2",
        "error",
        "hangs",
    ]
    failures_df = (
        Store(spark, store_dir)
        .read(geocoding.GEOCODER_RESPONSES)
        .filter("body IS NULL")
    )
    assert rows(failures_df, "failure") == [("ConnectionError()",), ("timed out",)]

    assert fetch("1", "error", retry_failures=True).count() == 4
    assert [code for _, code in read_request_log(log)][4:] == ["error"]


def test_rate_limit_applies_across_tasks_and_responses_are_saved_in_batches(
    spark, store_dir, geocoder, log
):
    codes_df = create_postal_codes_df(spark, *map(str, range(8)))
    limits = geocoding.GeocoderLimits(pause=0.4, timeout=1, save_every=2)
    responses_df = geocoding.fetch_responses(codes_df, geocoder, store_dir, limits)
    request_times = [ts for ts, _ in read_request_log(log)]
    assert responses_df.count() == len(request_times) == 8
    assert min(later - earlier for earlier, later in pairwise(request_times)) > 0.3
    assert Store(spark, store_dir).version == 2


def test_refresh_lookup_keeps_resolved_codes_and_retries_unresolved(spark, store_dir):
    def refresh(codes, city_by_code):
        body_template = '[{"lat": 1, "lon": 2, "display_name": "%s"}]'
        responses = [
            ("SK", code, body_template % city) for code, city in city_by_code.items()
        ]
        directory = PostalDirectory(
            landed(spark, "gazetteer", ""),
            landed(
                spark, "geocoder_replies", "country_code postal_code body", *responses
            ),
        )
        keys_df = postal_keys(create_postal_codes_df(spark, *codes))
        lookup_df = geocoding.refresh_lookup(keys_df, directory, store_dir)
        return rows(lookup_df, "postal_code_clean city refresh_action")

    refresh(["111", "2222"], {"111": "Old"})
    assert refresh(["111", "333"], {"111": "New", "02222": "Found"}) == [
        ("111", "Old", "kept"),
        ("2222", "Found", "retried"),
        ("333", None, "added"),
    ]
