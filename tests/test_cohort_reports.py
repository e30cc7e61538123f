import pytest

from tables import assert_same_rows, sf_dir
from trialscope.plans import cohort_reports as cr

CASES = [
    (cr.trial_cohort, cr.TRIAL_COHORT_SQL),
    (cr.early_watch_conversion, cr.EARLY_WATCH_CONVERSION_SQL),
    (cr.cancellation_flags, cr.CANCELLATION_FLAGS_SQL),
    (cr.start_date_parts, cr.START_DATE_PARTS_SQL),
    (cr.holdout_split, cr.HOLDOUT_SPLIT_SQL),
    (cr.user_sample, cr.USER_SAMPLE_SQL),
    (cr.cohort_value_counts, cr.COHORT_VALUE_COUNTS_SQL),
    (cr.offer_outcome_crosstab, cr.OFFER_OUTCOME_CROSSTAB_SQL),
    (cr.top_referral_sources, cr.TOP_REFERRAL_SOURCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


MORE = [
    (cr.class_balance_weights, cr.CLASS_BALANCE_WEIGHTS_SQL),
    (cr.one_hot_channels, cr.ONE_HOT_CHANNELS_SQL),
    (cr.channel_group_flags, cr.CHANNEL_GROUP_FLAGS_SQL),
    (cr.weekly_channel_conversion, cr.WEEKLY_CHANNEL_CONVERSION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_oversample_balances_training_classes(spark, scale):
    d = sf_dir(scale)
    rows = cr.minority_oversample(spark, d).collect()
    split = {r["user_uid"]: r["split"] for r in cr.holdout_split(spark, d).collect()}
    assert all(split[r["user_uid"]] == "train" for r in rows)
    assert len(rows) == sum(1 for s in split.values() if s == "train")
    for seg in ("week", "month"):
        tot = {0: 0, 1: 0}
        sizes = {0: 0, 1: 0}
        for r in rows:
            if r["segment"] == seg:
                tot[r["success"]] += r["copies"]
                sizes[r["success"]] += 1
        if sizes[0] and sizes[1]:
            assert tot[0] == tot[1] == max(sizes.values())
            small = min(sizes, key=sizes.get)
            big, little = max(sizes.values()), min(sizes.values())
            assert all(r["copies"] in (big // little, -(-big // little)) for r in rows
                       if r["segment"] == seg and r["success"] == small)
