"""The cohort filters, recoding and the clean long table on hand-made edge cases."""

from __future__ import annotations

from toxtrend.plans import clean as C
from toxtrend.study import CLEAN_COLUMNS

from fixtures import edge_frame, wide_flags

T, F_, N = {True}, {False}, {None}
TF = {True, False}
DRUGS = ["Alcohol", "Cannabinoid", "Depressant", "Narcotic", "Other", "Stimulant"]

# unique_id: (sex, agecat, flags in DRUGS order)
EXPECTED = {
    "1_1_1_1999": ("Male", "< 25 years", [F_, F_, F_, F_, F_, F_]),
    "2_1_1_1999": ("Female", "25--44 years", [T, T, F_, F_, F_, F_]),
    "3_1_1_1999": ("Male", "45--64 years", [T, F_, TF, TF, F_, F_]),
    "4_1_1_1999": ("Female", "65 years +", [N, TF, F_, F_, F_, F_]),
    "5_1_1_1999": (None, None, [N, N, N, N, N, N]),
    "6_1_1_1999": ("Male", "25--44 years", [T, F_, F_, F_, TF, TF]),
    "1_1_1_2010": (None, "65 years +", [F_, F_, TF, TF, F_, TF]),
    "2_1_1_2010": ("Female", None, [N, TF, F_, F_, TF, F_]),
    "3_1_1_2010": ("Male", "45--64 years", [T, N, N, N, N, N]),
    "4_NA_1_2010": ("Male", "< 25 years", [F_, T, F_, F_, F_, F_]),
}


def test_clean_long_matches_edge_cases(spark):
    out = C.clean_long(edge_frame(spark))
    assert tuple(out.columns) == CLEAN_COLUMNS
    rows = out.collect()
    assert len(rows) == 70
    got = wide_flags(rows)
    assert set(got) == set(EXPECTED)
    for uid, (sex, agecat, flags) in EXPECTED.items():
        assert got[uid] == dict(zip(DRUGS, flags)), uid
        assert {(r["sex"], r["agecat"]) for r in rows if r["unique_id"] == uid} == {(sex, agecat)}
    assert len(set(rows)) == len(rows)


def test_one_row_per_drug_drops_the_extra_false_row(spark):
    rows = C.clean_long(edge_frame(spark), one_row_per_drug=True).collect()
    assert len(rows) == 60
    got = wide_flags(rows)
    assert got["3_1_1_1999"]["Narcotic"] == {True}
    assert got["1_1_1_1999"]["Narcotic"] == {False}
    assert got["5_1_1_1999"]["Other"] == {None}


def test_repeated_rows_and_revisions_pool_into_one_person(spark):
    from fixtures import EDGE_ROWS
    first = list(EDGE_ROWS[0])
    revised = list(first)
    revised[11] = 600          # a later delivery finds a cannabinoid
    revised[10] = 50           # and a positive alcohol result
    rows = C.clean_long(edge_frame(spark, [first, first, revised])).collect()
    got = wide_flags(rows)["1_1_1_1999"]
    assert got["Cannabinoid"] == {True, False}
    assert got["Narcotic"] == {False}
    assert got["Alcohol"] == {True, False}


def test_study_cohort_keys_and_filters(spark):
    rows = C.study_cohort(edge_frame(spark)).collect()
    ids = sorted(r["unique_id"] for r in rows)
    assert ids == sorted(EXPECTED)


def test_recode_persons(spark):
    rows = {r["unique_id"]: r for r in C.recode_persons(edge_frame(spark)).collect()}
    r = rows["1_1_1_2010"]
    assert (r["sex"], r["age"], r["agecat"], r["alcohol"]) == (None, 99, "65 years +", False)
    assert (r["drug1"], r["drug2"], r["drug3"]) == ("Narcotic", "Depressant", "Stimulant")
    r = rows["2_1_1_2010"]
    assert (r["age"], r["agecat"], r["alcohol"]) == (None, None, None)
    r = rows["3_1_1_2010"]
    assert (r["drug1"], r["drug2"], r["drug3"]) == (None, None, None)
    r = rows["4_1_1_1999"]
    assert (r["alcohol"], r["drug1"], r["drug2"]) == (None, "Cannabinoid", "None")


def test_person_sets_and_indicators(spark):
    sets = {r["unique_id"]: r for r in C.person_drug_sets(edge_frame(spark)).collect()}
    assert sets["3_1_1_1999"]["drug_set"] == ["Depressant", "Narcotic"]
    assert sets["4_1_1_1999"]["drug_set"] == ["Cannabinoid", "None"]
    assert sets["5_1_1_1999"]["drug_set"] == []
    assert sets["1_1_1_1999"]["n_rows"] == 1
    ind = {r["unique_id"]: r for r in C.person_drug_indicators(edge_frame(spark)).collect()}
    assert ind["1_1_1_1999"]["none_only"] is True
    assert ind["4_1_1_1999"]["none_only"] is False
    assert ind["5_1_1_1999"]["none_only"] is None
    assert ind["5_1_1_1999"]["cannabinoid"] is None
    assert ind["3_1_1_1999"]["narcotic"] is True and ind["3_1_1_1999"]["other"] is False
    assert ind["4_1_1_1999"]["alcohol"] is None


def test_clean_plan_has_one_exchange_and_no_python(spark):
    plan = C.clean_long(edge_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "Python" not in plan and "ArrowEval" not in plan
