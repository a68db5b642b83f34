"""Study configuration: the codes, bins and labels that define the cohort.

Every operator in the package takes its codes as arguments; this module holds
the one configuration the study uses, so a different study (other states,
other bins) only needs another ``StudyConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Person columns of the yearly person files, in the order the typed tables use.
PERSON_COLUMNS = (
    "st_case", "veh_no", "per_no", "state", "per_typ", "inj_sev", "lag_hrs",
    "lag_mins", "age", "alc_res", "drugres1", "drugres2", "drugres3", "sex",
)

# Spark types of the person columns; ids are 64-bit, codes 32-bit.
PERSON_TYPES = {
    "st_case": "bigint", "veh_no": "int", "per_no": "bigint", "state": "int",
    "per_typ": "int", "inj_sev": "int", "lag_hrs": "int", "lag_mins": "int",
    "age": "int", "alc_res": "int", "drugres1": "int", "drugres2": "int",
    "drugres3": "int", "sex": "int",
}

# The person key of a raw record; unique_id is these parts joined by "_".
PERSON_KEY = ("st_case", "veh_no", "per_no", "year")

# Drug result slots of a person row.
DRUG_SLOTS = ("drugres1", "drugres2", "drugres3")

# Columns of the clean long table, in order.
CLEAN_COLUMNS = ("unique_id", "sex", "year", "agecat", "drug_type", "positive_for_drug")
CLEAN_DDL = ("unique_id string, sex string, year int, agecat string, "
             "drug_type string, positive_for_drug boolean")


@dataclass(frozen=True)
class StudyConfig:
    """Cohort definition and coding rules of the drug and alcohol study."""

    # Study years, first to last.
    first_year: int = 1999
    last_year: int = 2010
    # Person type 1 is the driver; injury severity 4 is a fatal injury.
    driver_code: int = 1
    fatal_code: int = 4
    # State codes of the six study states.
    states: tuple[int, ...] = (6, 15, 17, 33, 44, 54)
    # Missing-value codes; the coding of hours and age changed after 2008.
    recode_cutoff_year: int = 2008
    lag_hrs_missing_old: tuple[int, ...] = (99, 999)
    lag_hrs_missing_new: tuple[int, ...] = (999,)
    lag_mins_missing: tuple[int, ...] = (99,)
    age_missing_old: tuple[int, ...] = (99,)
    age_missing_new: tuple[int, ...] = (998, 999)
    # Blood alcohol in hundredths: above 94 means not tested or unknown.
    alc_res_max_valid: int = 94
    alc_res_positive_min: int = 1
    # Sex codes and labels; other codes are missing.
    sex_labels: tuple[tuple[int, str], ...] = ((1, "Male"), (2, "Female"))
    # Age bins, left-closed, the last one closed on both ends.
    age_breaks: tuple[int, ...] = (0, 25, 45, 65, 1000)
    age_labels: tuple[str, ...] = ("< 25 years", "25--44 years", "45--64 years", "65 years +")
    # Drug code ranges (inclusive) in rule order; a later rule wins on overlap.
    drug_rules: tuple[tuple[int, int, str], ...] = (
        (100, 295, "Narcotic"),
        (300, 395, "Depressant"),
        (400, 495, "Stimulant"),
        (600, 695, "Cannabinoid"),
        (500, 595, "Other"),
        (700, 996, "Other"),
        (1, 1, "None"),
    )
    # Categories a drug slot can take, sorted; "None" is a tested-negative result.
    slot_categories: tuple[str, ...] = (
        "Cannabinoid", "Depressant", "Narcotic", "None", "Other", "Stimulant")
    # Drug types of the clean long table: alcohol plus the five drug groups.
    drug_types: tuple[str, ...] = (
        "Alcohol", "Cannabinoid", "Depressant", "Narcotic", "Other", "Stimulant")
    # Year periods of the sex-by-period table, right-closed, first closed both ends.
    period_breaks: tuple[int, ...] = (1999, 2002, 2006, 2010)
    period_labels: tuple[str, ...] = ("1999-2002", "2003-2006", "2007-2010")
    # Labels of the trend tables, in report order; Nonalcohol pools the drug groups.
    trend_labels: tuple[str, ...] = (
        "Alcohol", "Nonalcohol", "Narcotic", "Depressant", "Stimulant", "Cannabinoid", "Other")
    pooled_label: str = "Nonalcohol"
    alcohol_label: str = "Alcohol"
    endpoint_years: tuple[int, ...] = field(default=(1999, 2010))

    @property
    def drug_groups(self) -> tuple[str, ...]:
        """Drug types other than alcohol, in table order."""
        return tuple(d for d in self.drug_types if d != self.alcohol_label)


STUDY = StudyConfig()
