"""Tests for SCD2 change detection and the merge, append-only and snapshot rebuild strategies."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow import DimensionSpec
from dimflow.operators.backfill import apply_corrections, scd2_backfill
from dimflow.operators.changes import (
    classify_changes,
    count_changes_missed_by_digest,
    add_row_fingerprint,
)
from dimflow.operators.history_health import audit_history, repair_history
from dimflow.operators.history_log import resolve_log
from dimflow.operators.scd2 import rebuild_snapshot, scd2_append_only, scd2_merge
from dimflow.operators.temporal import active_rows, as_of
from dimflow.session import materialize
from tests.support import (
    OPEN_END_DATE,
    as_multiset,
    feb,
    find_file_scans,
    jan,
    rows,
    shuffles_of,
)

DIM_SPEC = DimensionSpec(keys=["id"], tracked=["segment"])
BATCH_SCHEMA = "id bigint, name string, segment string"
DIM_SCHEMA = f"{BATCH_SCHEMA}, effective_from date, effective_to date, is_active string"
ACTIVE_RETAIL_ROW = (1, "Ada", "Retail", jan(1), OPEN_END_DATE, "Y")
EXPIRED_RETAIL_ROW = (1, "Ada", "Retail", jan(1), feb(24), "N")
SME = (1, "Ada", "SME", feb(25), OPEN_END_DATE, "Y")


@pytest.mark.parametrize(
    ("end_style", "end"), [("inclusive", feb(24)), ("exclusive", feb(25))]
)
def test_merge_expires_previous_version_without_gap(frame, end_style, end):
    spec = replace(DIM_SPEC, end_style=end_style)
    dim = scd2_merge(
        frame(DIM_SCHEMA, ACTIVE_RETAIL_ROW),
        frame(BATCH_SCHEMA, SME[:3]),
        spec,
        feb(25),
    )
    assert rows(dim) == as_multiset((*ACTIVE_RETAIL_ROW[:4], end, "N"), SME)
    assert as_of(dim, spec, feb(24)).first().segment == "Retail"
    assert as_of(dim, spec, feb(25)).first().segment == "SME"


def test_as_of_misses_last_day_when_inclusive_end_is_read_as_exclusive(frame):
    dim = frame(DIM_SCHEMA, EXPIRED_RETAIL_ROW, SME)
    assert as_of(dim, replace(DIM_SPEC, end_style="exclusive"), feb(24)).isEmpty()


def test_merge_inserts_new_keys_unless_disabled(frame):
    dim = frame(DIM_SCHEMA, ACTIVE_RETAIL_ROW)
    batch = frame(BATCH_SCHEMA, (2, "Bo", "SME"))
    assert rows(scd2_merge(dim, batch, DIM_SPEC, feb(25))) == as_multiset(
        ACTIVE_RETAIL_ROW, (2, "Bo", *SME[2:])
    )
    assert rows(
        scd2_merge(dim, batch, DIM_SPEC, feb(25), add_new_keys=False)
    ) == as_multiset(ACTIVE_RETAIL_ROW)


def test_untracked_and_new_columns_create_no_version(frame):
    batch = frame(f"{BATCH_SCHEMA}, grade int", (1, "Renamed", "Retail", 4))
    merged = scd2_merge(
        frame(DIM_SCHEMA, ACTIVE_RETAIL_ROW),
        batch,
        DIM_SPEC,
        feb(25),
        new_columns=["grade"],
    )
    assert rows(merged) == as_multiset((*ACTIVE_RETAIL_ROW, None))


def test_map_columns_pass_through_but_cannot_be_tracked(frame):
    batch = frame(f"{BATCH_SCHEMA}, tags map<string, int>", (*SME[:3], {"a": 1}))
    merged = scd2_merge(
        frame(DIM_SCHEMA, ACTIVE_RETAIL_ROW),
        batch,
        DIM_SPEC,
        feb(25),
        new_columns=["tags"],
    )
    assert active_rows(merged, DIM_SPEC).first().tags == {"a": 1}
    with pytest.raises(ValueError, match="comparable"):
        scd2_merge(merged, batch, replace(DIM_SPEC, tracked=["tags"]), feb(26))


@pytest.mark.parametrize(
    ("records", "message"),
    [
        ([(1, "Ada", "A"), (1, "Ada", "B")], "repeats key"),
        ([(None, "Ada", "A")], "null key"),
    ],
)
def test_merge_rejects_duplicate_or_null_keys(frame, records, message):
    with pytest.raises(Exception, match=message):
        scd2_merge(
            frame(DIM_SCHEMA, ACTIVE_RETAIL_ROW),
            frame(BATCH_SCHEMA, *records),
            DIM_SPEC,
            feb(25),
        ).collect()


def test_strict_dates_rejects_backdated_change(frame):
    spec = replace(DIM_SPEC, strict_dates=True)
    with pytest.raises(Exception, match="before the active version"):
        scd2_merge(
            frame(DIM_SCHEMA, SME),
            frame(BATCH_SCHEMA, ACTIVE_RETAIL_ROW[:3]),
            spec,
            feb(1),
        ).collect()


def test_strict_dates_overwrites_same_day_version(frame):
    dim = frame(DIM_SCHEMA, EXPIRED_RETAIL_ROW, SME)
    batch = frame(BATCH_SCHEMA, (1, "Ada", "Corporate"))
    merged = scd2_merge(dim, batch, replace(DIM_SPEC, strict_dates=True), feb(25))
    assert rows(merged) == as_multiset(
        EXPIRED_RETAIL_ROW, (1, "Ada", "Corporate", feb(25), OPEN_END_DATE, "Y")
    )


def test_change_detection_handles_nulls_and_embedded_delimiters(frame):
    schema = "id bigint, a string, b string"
    spec = DimensionSpec(["id"], ["a", "b"])
    old = frame(schema, (1, None, "x"), (2, None, None), (3, "x||y", "z"))
    new = frame(schema, (1, "x", None), (2, "", None), (3, "x", "y||z"))
    assert {row.change_type for row in classify_changes(new, old, spec).collect()} == {
        "changed"
    }
    assert rows(count_changes_missed_by_digest(new, old, spec)) == as_multiset(
        ("a,b", 2, 2), ("a", 1, 1)
    )
    for encoding, n_digests in [("concat", 3), ("json", 6)]:
        digests = add_row_fingerprint(old.union(new), spec.tracked, encoding).select(
            "hash_val"
        )
        assert digests.distinct().count() == n_digests


def test_append_only_load_ignores_superseded_active_rows(frame):
    log = frame(
        f"{DIM_SCHEMA}, load_seq bigint",
        (*ACTIVE_RETAIL_ROW, 1),
        (*EXPIRED_RETAIL_ROW, 2),
        (*SME, 2),
    )
    assert scd2_append_only(
        log, frame(BATCH_SCHEMA, SME[:3]), DIM_SPEC, feb(26), 3
    ).isEmpty()
    assert rows(as_of(log, DIM_SPEC, jan(15), tie_break=["load_seq"])) == as_multiset(
        (*EXPIRED_RETAIL_ROW, 2)
    )


def test_corrections_shuffle_history_once_and_preserve_nulls_and_unaffected_rows(
    frame, nothing_is_small
):
    unaffected = [(2, *ACTIVE_RETAIL_ROW[1:]), (None, *ACTIVE_RETAIL_ROW[1:])] * 2
    history = materialize(
        frame(DIM_SCHEMA, ACTIVE_RETAIL_ROW, ACTIVE_RETAIL_ROW, *unaffected)
    )
    records = [
        (1, "Ada", None, jan(10)),
        (3, "Cy", "SME", None),
        (None, "Bo", "SME", jan(10)),
    ]
    feed = materialize(frame(f"{BATCH_SCHEMA}, day date", *records, *records))
    expected = [
        (1, "Ada", "Retail", jan(1), jan(9), "N"),
        (1, "Ada", None, jan(10), OPEN_END_DATE, "Y"),
        (3, "Cy", "SME", None, OPEN_END_DATE, "Y"),
    ]
    assert rows(apply_corrections(history, feed, DIM_SPEC, "day", [])) == as_multiset(
        *expected, *unaffected
    )
    assert rows(apply_corrections(history, feed.limit(0), DIM_SPEC, "day", [])) == rows(
        history
    )
    with shuffles_of("effective_from") as shuffles:
        corrected = materialize(
            apply_corrections(history, feed, DIM_SPEC, "day", [], keep_others=False)
        )
    assert rows(corrected) == as_multiset(*expected)
    assert len(shuffles) == 1


def test_backdated_record_splits_expired_version(frame):
    feed = frame(
        f"{BATCH_SCHEMA}, day date, seq int", (1, "Ada", "Private", jan(10), 1)
    )
    corrected = apply_corrections(
        frame(DIM_SCHEMA, EXPIRED_RETAIL_ROW, SME), feed, DIM_SPEC, "day", ["seq"]
    )
    assert rows(corrected) == as_multiset(
        (1, "Ada", "Retail", jan(1), jan(9), "N"),
        (1, "Ada", "Private", jan(10), feb(24), "N"),
        SME,
    )


def test_repair_history_reports_removed_rows_and_passes_audit(frame):
    removed = [
        (*ACTIVE_RETAIL_ROW, "same_start"),
        (*EXPIRED_RETAIL_ROW, "same_start"),
        (1, "Ada", "Retail", jan(5), OPEN_END_DATE, "Y", "no_change"),
        (1, "Ada", "Private", feb(9), feb(1), "N", "inverted"),
        (None, *SME[1:], "missing_key"),
    ]
    result = repair_history(
        frame(DIM_SCHEMA, ACTIVE_RETAIL_ROW, SME, *[row[:-1] for row in removed]),
        DIM_SPEC,
    )
    assert rows(result.history) == as_multiset(EXPIRED_RETAIL_ROW, SME)
    assert rows(result.removed) == as_multiset(*removed)
    assert audit_history(result.history, DIM_SPEC).isEmpty()


def test_append_only_load_scans_log_once(frame, nothing_is_small):
    log = materialize(frame(f"{DIM_SCHEMA}, load_seq bigint", (*ACTIVE_RETAIL_ROW, 1)))
    entries = scd2_append_only(log, frame(BATCH_SCHEMA, SME[:3]), DIM_SPEC, feb(25), 2)
    assert rows(entries) == as_multiset((*EXPIRED_RETAIL_ROW, 2), (*SME, 2))
    assert len(find_file_scans(entries)) == 1


@settings(max_examples=6)
@given(
    batches=st.lists(
        st.dictionaries(
            st.integers(0, 30), st.sampled_from(["A", "B", "", None]), min_size=15
        ),
        min_size=3,
        max_size=3,
    ),
    end_style=st.sampled_from(["inclusive", "exclusive"]),
)
def test_all_load_strategies_build_the_same_history(frame, batches, end_style):
    spec = replace(DIM_SPEC, end_style=end_style)
    dim = frame(DIM_SCHEMA)
    snapshot = frame(DIM_SCHEMA)
    log = frame(f"{DIM_SCHEMA}, load_seq bigint")
    feed = []
    for load_seq, segments in enumerate(batches, start=1):
        records = [
            (key, f"name {load_seq}", segment) for key, segment in segments.items()
        ]
        batch, day = frame(BATCH_SCHEMA, *records), jan(load_seq)
        dim = materialize(scd2_merge(dim, batch, spec, day))
        snapshot = materialize(rebuild_snapshot(snapshot, batch, spec, day))
        log = materialize(log.union(scd2_append_only(log, batch, spec, day, load_seq)))
        feed += [(*record, day) for record in records]
    assert rows(resolve_log(log, spec).drop("load_seq")) == rows(dim)
    assert rows(
        scd2_backfill(frame(f"{BATCH_SCHEMA}, day date", *feed), spec, "day", [])
    ) == rows(dim)
    assert rows(snapshot) == rows(active_rows(dim, spec))
    assert audit_history(dim, spec).isEmpty()


@pytest.mark.parametrize(
    "options",
    [{"keys": "id"}, {"tracked": []}, {"tracked": ["id"]}, {"end_style": "open"}],
)
def test_dimension_spec_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        replace(DIM_SPEC, **options)
