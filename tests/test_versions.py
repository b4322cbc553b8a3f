import random
from datetime import timedelta

import pytest

from tests.builders import create_df, jan
from tests.compare import sort_rows, collect_sorted_rows
from tillhouse.operators.versions import (
    MissingMemberPolicy,
    find_invalid_versions,
    merge_scd2_day,
    build_scd2_from_snapshots,
)

OBSERVATIONS_SCHEMA = "id string, day date, rate int"
VERSIONS_SCHEMA = "id string, rate int, from_date date, to_date date"


def reference_scd2_merge(versions, members, day, missing_policy):
    result, unchanged_members = [], set()
    for member, rate, from_date, to_date in versions:
        if to_date is not None:
            result.append((member, rate, from_date, to_date))
        elif (
            members[member] == rate
            if member in members
            else missing_policy == MissingMemberPolicy.KEEP
        ):
            result.append((member, rate, from_date, None))
            unchanged_members.add(member)
        elif from_date < day:
            result.append((member, rate, from_date, day - timedelta(1)))
    return sort_rows(
        result
        + [
            (member, rate, day, None)
            for member, rate in members.items()
            if member not in unchanged_members
        ]
    )


def random_members(rng):
    return {
        f"m{n}": rng.choice([1, 1, 2, None]) for n in range(40) if rng.random() < 0.7
    }


@pytest.mark.parametrize("absent", MissingMemberPolicy)
def test_scd2_merge_matches_reference_including_same_day_rerun(spark, absent):
    rng, versions = random.Random(1), []
    for day in map(jan, (1, 2, 2, 4)):
        members = random_members(rng)
        snapshot_df = create_df(spark, "id string, rate int", members.items())
        merged_rows = collect_sorted_rows(
            merge_scd2_day(
                create_df(spark, VERSIONS_SCHEMA, versions),
                snapshot_df,
                "id",
                ["rate"],
                day,
                absent,
            )
        )
        versions = reference_scd2_merge(versions, members, day, absent)
        assert merged_rows == versions


@pytest.mark.parametrize("absent", MissingMemberPolicy)
def test_scd2_from_snapshots_matches_daily_merges(spark, absent):
    rng = random.Random(2)
    versions = []
    observations = []
    for day in map(jan, range(1, 13)):
        members = {} if day == jan(6) else random_members(rng)
        versions = reference_scd2_merge(versions, members, day, absent)
        observations += [(member, day, rate) for member, rate in members.items()]
    assert (
        collect_sorted_rows(
            build_scd2_from_snapshots(
                create_df(spark, OBSERVATIONS_SCHEMA, observations),
                "id",
                "day",
                ["rate"],
                absent,
            )
        )
        == versions
    )


def test_snapshot_gaps_split_versions_unless_policy_is_keep(spark):
    selling_days = {
        "shops": [15, 16, 18, 19, 20, 21, 23, 24],
        "app": [17, 18, 20, 22, 23],
    }
    observations_df = create_df(
        spark,
        OBSERVATIONS_SCHEMA,
        [(name, jan(day), 1) for name, days in selling_days.items() for day in days],
    )
    assert collect_sorted_rows(
        build_scd2_from_snapshots(observations_df, "id", "day", ["rate"]),
        "id",
        "from_date",
        "to_date",
    ) == [
        ("app", jan(17), jan(18)),
        ("app", jan(20), jan(20)),
        ("app", jan(22), jan(23)),
        ("shops", jan(15), jan(16)),
        ("shops", jan(18), jan(21)),
        ("shops", jan(23), None),
    ]
    keep_policy_df = build_scd2_from_snapshots(
        observations_df, "id", "day", ["rate"], MissingMemberPolicy.KEEP
    )
    assert collect_sorted_rows(keep_policy_df, "id", "from_date", "to_date") == [
        ("app", jan(17), None),
        ("shops", jan(15), None),
    ]


def test_detects_each_type_of_invalid_version(spark):
    periods_by_member = {
        "sound": [(None, jan(1)), (jan(2), jan(2)), (jan(5), None)],
        "backwards": [(jan(2), jan(1))],
        "twice open": [(jan(1), None), (jan(1), None)],
        "overlapping": [(jan(1), jan(3)), (jan(3), None)],
    }
    versions_df = create_df(
        spark,
        VERSIONS_SCHEMA,
        [
            (name, 1, *period)
            for name, periods in periods_by_member.items()
            for period in periods
        ],
    )
    assert collect_sorted_rows(
        find_invalid_versions(versions_df, "id"), "id", "fault"
    ) == [
        ("backwards", "ends before it starts"),
        ("overlapping", "overlaps the next version"),
        ("twice open", "is open beside a later version"),
    ]
