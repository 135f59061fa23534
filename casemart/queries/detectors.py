"""Queries that run each detector individually on the active cases, with its default thresholds."""

from pyspark.sql import DataFrame, SparkSession

from casemart.operators import sketches
from casemart.operators.detectors import (
    addresses,
    base,
    contacts,
    geography,
    identity,
    income,
    insurance,
    prescribers,
    timelines,
)
from casemart.sources.tables import read_table


def active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every case and register the result as the temp view ``active_cases``."""
    active_df = _active(spark, data_dir)
    active_df.createOrReplaceTempView("active_cases")
    return active_df


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the address, phone, email and names of each active row."""
    return base.normalize_identifiers(_active(spark, data_dir))


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find home addresses used by more than five cases."""
    return _active(spark, data_dir).transform(contacts.address_clusters())


def phone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers used by more than five cases."""
    return _active(spark, data_dir).transform(contacts.phone_clusters())


def facility_keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose home address contains a correctional facility keyword."""
    return _active(spark, data_dir).transform(contacts.facility_keyword_match())


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses used by three or more patients."""
    return _active(spark, data_dir).transform(contacts.shared_emails())


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers used under different surnames."""
    return _active(spark, data_dir).transform(contacts.shared_phones())


def address_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by four or more surnames, ordered by descending count."""
    return _active(spark, data_dir).transform(contacts.address_rings())


def contact_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones and emails shared by four or more surnames."""
    return contacts.contact_rings(_active(spark, data_dir))


def degenerate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with a placeholder phone or identical preferred and alternate numbers."""
    return _active(spark, data_dir).transform(contacts.degenerate_phones())


def sequential_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose phone number is a sequence of consecutive digits."""
    return _active(spark, data_dir).transform(contacts.sequential_phones())


def identity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cases that appear to be the same person under two patient ids."""
    return identity.identity_pairs(_active(spark, data_dir))


def corroborated_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with a likely identity match that also shares their phone, email or home address."""
    return identity.corroborated_identities(_active(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve transitively matched patient ids into identity clusters."""
    return identity.identity_clusters(_active(spark, data_dir))


def stitched_double_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases in the same identity cluster whose eligibility overlaps under different patient ids."""
    active_df = _active(spark, data_dir)
    return identity.stitched_double_enrollment(
        active_df, identity.identity_clusters(active_df)
    )


def enrollment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of patients linked by shared addresses, phones and emails."""
    return identity.enrollment_rings(_active(spark, data_dir))


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with the same birth date and similar full names."""
    return identity.similar_names(_active(spark, data_dir))


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants of the same home address within a ZIP code."""
    return identity.similar_addresses(_active(spark, data_dir))


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each home address to a canonical form and find the address rings that spelling variants had hidden."""
    return addresses.standardize_addresses(_active(spark, data_dir))


def similar_ship_to_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate ship-to addresses across the whole program."""
    return identity.similar_ship_to_addresses(_active(spark, data_dir))


def income_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose reported income, FPL or household size conflicts with the validated figures."""
    return _active(spark, data_dir).transform(income.income_divergence())


def qualifies_on_reported_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases within the income limit on reported figures but not on validated figures."""
    return _active(spark, data_dir).transform(income.qualifies_on_reported_only())


def fpl_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bunching of reported FPLs just below each common eligibility threshold."""
    return income.fpl_bunching(_active(spark, data_dir))


def fpl_bunching_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases just below the eligibility threshold, if reported FPLs show bunching there."""
    return income.fpl_bunching_cases(_active(spark, data_dir))


def net_worth_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that claim a qualifying income while declaring large assets."""
    return _active(spark, data_dir).transform(income.net_worth_conflict())


def subsidy_asset_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that receive the low-income subsidy while declaring large assets."""
    return _active(spark, data_dir).transform(income.subsidy_asset_conflict())


def prescriber_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescribers with unusually high case volume, by absolute count or by rank."""
    return prescribers.prescriber_outliers(_active(spark, data_dir))


def prescriber_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescribers with ten or more new cases within a thirty-day window."""
    return prescribers.prescriber_velocity(_active(spark, data_dir))


def approx_prescriber_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prescribers, screened for unusual volume using approximate counts."""
    return sketches.screen_prescribers(_active(spark, data_dir))


def office_contact_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find office contacts shared by five or more prescribers, ordered by descending count."""
    return _active(spark, data_dir).transform(prescribers.office_contact_reuse())


def prescriber_address_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose prescriber address matches the patient's home address."""
    return _active(spark, data_dir).transform(
        prescribers.prescriber_address_collision()
    )


def prescriber_ship_to_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose ship-to address matches the prescriber's address."""
    return _active(spark, data_dir).transform(
        prescribers.prescriber_ship_to_collision()
    )


def prescriber_state_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescribers whose patients live in five or more states."""
    return _active(spark, data_dir).transform(prescribers.prescriber_state_spread())


def state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose prescriber and patient are in different states."""
    return _active(spark, data_dir).transform(geography.state_mismatch())


def zip_state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose ZIP code and state do not match the ZIP lookup table."""
    return geography.zip_state_mismatch(
        _active(spark, data_dir), read_table(spark, data_dir, "zip_states")
    )


def ship_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ship-to addresses shared by five or more patients, ordered by descending count."""
    return _active(spark, data_dir).transform(geography.ship_to_clusters())


def ship_to_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose ship-to address differs from the patient's home address."""
    return _active(spark, data_dir).transform(geography.ship_to_mismatch())


def timeline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active row with the results of the four date checks."""
    return timelines.timeline_checks(_active(spark, data_dir))


def determined_before_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases decided before they were received, with both dates."""
    return _active(spark, data_dir).transform(timelines.determined_before_receipt())


def rapid_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases shipped less than two days after receipt, with both dates."""
    return _active(spark, data_dir).transform(timelines.rapid_ship())


def ship_after_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases shipped after their eligibility ended, with both dates."""
    return _active(spark, data_dir).transform(timelines.ship_after_eligibility())


def inverted_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases whose eligibility ends before it starts, with both dates."""
    return _active(spark, data_dir).transform(timelines.inverted_eligibility())


def eligibility_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eligibility windows that start before the patient's previous window has ended."""
    return timelines.eligibility_overlaps(_active(spark, data_dir))


def eligibility_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping eligibility windows and return the spans that cover multiple cases."""
    return timelines.eligibility_spans(_active(spark, data_dir))


def insurance_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with active medical insurance during their assistance period."""
    return _active(spark, data_dir).transform(insurance.insurance_overlap())


def payer_flag_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose insurance-used flag is inconsistent with whether a payer is on file."""
    return _active(spark, data_dir).transform(insurance.payer_flag_conflict())


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    return base.active_cases(read_table(spark, data_dir, "case_extract"))
