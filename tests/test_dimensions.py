"""Tests for change detection, surrogate keys, SCD Type 2 history and point-in-time lookups."""

import random
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quayline.jobs.dimension_loads import SUPPLIERS
from quayline.operators import dimensions
from quayline.operators.versions import is_valid_at, build_timeline, with_version
from tests.support.records import at, values

KEY = SUPPLIERS.key
SURROGATE_KEY = SUPPLIERS.surrogate_key
TRACKED = SUPPLIERS.tracked
AS_OF = datetime(2026, 6, 1)


def test_change_detection_compares_only_tracked_columns(make):
    existing = make.supplier_versions(
        {KEY: "tier"},
        {KEY: "terms"},
        {KEY: "no city"},
        {KEY: "no name", "name": None},
        {KEY: "closed", "is_current": False},
        {KEY: "twice"},
        {KEY: "twice", "country": "FR"},
    )
    feed = make.supplier_changes(
        {KEY: "tier", "quality_tier": "PREFERRED"},
        {KEY: "terms", "contract_terms_days": 60},
        *[{KEY: key} for key in ("unseen", "no city", "no name", "closed", "twice")],
    )
    assert dict(
        values(
            dimensions.classify_changes(
                SUPPLIERS.incoming(feed), existing, KEY, TRACKED
            ),
            KEY,
            "key_state",
        )
    ) == {
        **dict.fromkeys(["unseen", "closed"], "new"),
        **dict.fromkeys(["tier", "no name", "twice"], "changed"),
        **dict.fromkeys(["terms", "no city"], "unchanged"),
    }


def test_scd2_diff_supports_custom_key_and_missing_validity_columns(make):
    existing = make.table("sku string, price int", [("a", 1), ("b", 2), ("c", 3)])
    incoming = make.table("sku string, price int", [("a", 1), ("b", 5)])
    records = dimensions.compute_scd2_diff(incoming, existing, "sku", ["price"], AS_OF)
    assert values(
        records, "record_set", "price", "effective_from", "effective_to", "is_current"
    ) == [
        ("expiring", 2, None, AS_OF, False),
        ("new", 5, AS_OF, None, True),
        ("unchanged", 1, None, None, None),
    ]


def test_unknown_tracked_column_raises(make):
    with pytest.raises(AnalysisException):
        dimensions.classify_changes(
            make.supplier_changes(), make.supplier_versions(), KEY, ["tier"]
        )


def test_scd2_creates_contiguous_versions_and_preserves_absent_keys(make):
    existing = make.supplier_versions({}, {KEY: "absent"})
    incoming = SUPPLIERS.incoming(
        make.supplier_changes({"name": "Birch"}, {"name": "Cedar"}, {"name": None})
    )
    merged = dimensions.apply_scd2(
        incoming, existing, KEY, SURROGATE_KEY, TRACKED, AS_OF
    )
    assert values(
        merged, KEY, "name", "effective_from", "effective_to", "is_current"
    ) == [
        ("V1", "Alder", datetime(2026, 1, 1), AS_OF, False),
        ("V1", "Cedar", AS_OF, None, True),
        ("absent", "Alder", datetime(2026, 1, 1), None, True),
    ]


def test_surrogate_keys_are_new_unique_and_independent_of_partitioning(spark, make):
    inserts = spark.range(20_000).select(F.col("id").cast("string").alias(KEY))
    existing = make.supplier_versions({SURROGATE_KEY: 5_000_000})
    first, second = (
        dict(
            dimensions.with_surrogate_keys(
                inserts.repartition(num_partitions), existing, KEY, SURROGATE_KEY
            ).collect()
        )
        for num_partitions in (2, 7)
    )
    assert first == second
    assert len(set(first.values())) == 20_000
    assert min(first.values()) > 5_000_000


def test_history_creates_new_version_when_attributes_revert(make):
    feed = make.supplier_changes(
        {},
        {"contract_terms_days": 60, "changed_at": at(100)},
        {"name": "superseded", "changed_at": at(200)},
        {"name": "Birch", "changed_at": at(200)},
        {"changed_at": at(300)},
    )
    history = dimensions.build_history(feed, KEY, TRACKED)
    assert values(history, "effective_from", "effective_to", "name", "is_current") == [
        (at(1), at(200), "Alder", False),
        (at(200), at(300), "Birch", False),
        (at(300), None, "Alder", True),
    ]


def test_audit_detects_microsecond_gaps_and_overlaps(make):
    end_times = {"sound": at(0), "gap": at(-1 / 60e6), "overlap": at(1 / 60e6)}
    expired = [
        {KEY: key, "effective_to": end, "is_current": False}
        for key, end in end_times.items()
    ]
    history = make.supplier_versions(
        *expired, *[{KEY: key, "effective_from": at(0)} for key in end_times]
    )
    findings = dimensions.audit_history(history, KEY, SURROGATE_KEY)
    assert values(findings) == [("gap", 2, 1, 0, 1), ("overlap", 2, 1, 1, 0)]


@pytest.mark.parametrize("versions_per_era", [1000, 2], ids=["whole", "in eras"])
def test_point_in_time_lookup_matches_brute_force_with_gaps_and_overlaps(
    make, monkeypatch, versions_per_era
):
    monkeypatch.setattr(
        "quayline.operators.versions.VERSIONS_PER_ERA", versions_per_era
    )
    monkeypatch.setattr("quayline.operators.versions.SMALL_DIMENSION_BYTES", 0)
    rng = random.Random(5)
    versions = [
        {
            KEY: f"V{rng.choice([0, rng.randrange(150), rng.randrange(150)])}",
            "effective_from": at(rng.randrange(8)),
            "effective_to": rng.choice(
                [None, at(rng.randrange(10)), at(rng.randrange(10))]
            ),
        }
        for _ in range(600)
    ]

    def find_expected_sk(key, time):
        candidates = {
            sk: version
            for sk, version in enumerate(versions, 1)
            if version[KEY] == key and time
        }
        earliest = min(
            (version["effective_from"] for version in candidates.values()), default=None
        )
        matches = [
            sk
            for sk, version in candidates.items()
            if time < version["effective_from"] == earliest
            or version["effective_from"]
            <= time
            < (version["effective_to"] or datetime.max)
        ]
        return max(matches, default=None)

    lookups = [
        (f"V{key}", time)
        for key in range(150)
        for time in [None, *map(at, range(-1, 11))]
    ]
    facts = make.table("supplier_id string, time timestamp_ntz", lookups)
    dimension = make.supplier_versions(*versions)
    actual = values(with_version(facts, dimension, "supplier", "time", [SURROGATE_KEY]))
    assert len(actual) == len(lookups)
    assert {(key, time): sk for key, time, sk in actual} == {
        lookup: find_expected_sk(*lookup) for lookup in lookups
    }
    timeline_matches = facts.join(
        build_timeline(dimension, "supplier", [SURROGATE_KEY]), KEY
    ).filter(is_valid_at("time"))
    assert values(timeline_matches, KEY, "time", SURROGATE_KEY) == [
        match for match in actual if match[2]
    ]
