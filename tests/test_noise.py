import numpy as np
import pandas as pd
import pytest
from seedsift.plans import noise
from seedsift.schema import MEASURES
from tests.support import write_tables

COLUMNS = list(MEASURES)
FEATURE_JOBS = [
    noise.add_gaussian_noise,
    noise.add_impulse_noise,
    noise.add_missing_noise,
]


def _index_by_id(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index("measurement_id").sort_index()


@pytest.fixture(scope="module")
def original(small_dir) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{small_dir}/measurements.parquet")
    return _index_by_id(pdf.replace([np.inf, -np.inf], np.nan))


def _is_plausible_count(count: float, expected: float) -> bool:
    return abs(count - expected) <= 4.5 * expected**0.5 + 2


def _check_gaussian(before: pd.DataFrame, after: pd.DataFrame, strength: float) -> None:
    assert after.isna().equals(before.isna())
    z = (after - before) / (strength * before.std(ddof=0))
    tolerance = 4.5 / before.count() ** 0.5
    assert (z.mean().abs() < tolerance).all() and (
        (z.std() - 1).abs() < tolerance
    ).all()
    assert (((z.abs() < 1).sum() / z.count() - 0.68269).abs() < tolerance / 2).all()
    assert np.abs(z.corr() - np.eye(len(COLUMNS))).max(axis=None) < tolerance.max()


def _check_impulse(before: pd.DataFrame, after: pd.DataFrame, strength: float) -> None:
    changed = after.fillna(-1) != before.fillna(-1)
    low, high = (
        changed & np.isclose(after, before.quantile(q), 1e-12, 0)
        for q in (0.001, 0.999)
    )
    assert changed.equals(low | high)
    assert all(
        _is_plausible_count(n, strength / 2 * len(before))
        for n in [*low.sum(), *high.sum()]
    )


def _check_missing(before: pd.DataFrame, after: pd.DataFrame, strength: float) -> None:
    assert after.equals(before.mask(after.isna()))
    nulled = after.isna() & before.notna()
    assert all(map(_is_plausible_count, nulled.sum(), strength * before.count()))
    assert _is_plausible_count(
        (nulled.area & nulled.extent).sum(), strength**2 * len(before)
    )


def _check_labels(before: pd.Series, after: pd.Series, strength: float) -> None:
    assert _is_plausible_count((before != after).sum(), strength * len(before))
    for (old, new), count in pd.crosstab(before, after).stack().items():
        assert old == new or _is_plausible_count(
            count, strength / 6 * (before == old).sum()
        )


CHECKS = {
    "gaussian": _check_gaussian,
    "impulse": _check_impulse,
    "missing": _check_missing,
}


@pytest.mark.parametrize(
    "job, check, strength", list(zip(FEATURE_JOBS, CHECKS.values(), [0.1, 0.03, 0.1]))
)
def test_feature_noise_matches_distribution_and_only_affects_train_split(
    spark, small_dir, original, job, check, strength
):
    noisy_pdf = _index_by_id(job(spark, small_dir).toPandas())
    is_train = original.split == "train"
    assert noisy_pdf[~is_train].equals(
        original[~is_train]
    ) and noisy_pdf.class_label.equals(original.class_label)
    check(original.loc[is_train, COLUMNS], noisy_pdf.loc[is_train, COLUMNS], strength)


def test_label_noise_flips_train_labels_uniformly_to_other_classes(
    spark, small_dir, original
):
    noisy_pdf = _index_by_id(noise.add_label_noise(spark, small_dir).toPandas())
    eligible = (original.split == "train") & original.class_label.notna()
    assert noisy_pdf.noisy_label[~eligible].equals(original.class_label[~eligible])
    assert noisy_pdf.flipped.equals(
        eligible & (noisy_pdf.noisy_label != original.class_label)
    )
    _check_labels(original.class_label[eligible], noisy_pdf.noisy_label[eligible], 0.1)


@pytest.mark.parametrize("job", FEATURE_JOBS)
def test_strength_0_adds_no_noise(spark, small_dir, original, job):
    assert _index_by_id(job(spark, small_dir, strength=0).toPandas()).equals(original)


def test_strength_1_flips_every_train_label(spark, small_dir):
    noisy_df = noise.add_label_noise(spark, small_dir, strength=1)
    assert noisy_df.where(
        "flipped <> (split = 'train' AND class_label IS NOT NULL)"
    ).isEmpty()


def test_label_noise_requires_two_classes(spark, tmp_path):
    row = {"measurement_id": 1, "split": "train", "class_label": "SIRA"}
    with pytest.raises(ValueError, match="two classes"):
        noise.add_label_noise(spark, write_tables(tmp_path, measurements=[row]))
