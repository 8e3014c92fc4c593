"""Tests that evaluate models on held-out listings, which must not leak into training."""

import json
import math
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from marketlake.kinds import APARTMENTS
from marketlake.models.apartment_prices import (
    score_snapshots,
    train_and_test,
    train_price_model,
)
from marketlake.models.kitchens import learned_kitchen_imputation
from marketlake.models.places import fill_micro_district
from marketlake.models.plot_prices import plot_price_model
from marketlake.models.segments import market_segments, segment_market
from marketlake.plans.cleaning.listings import read_listings
from marketlake.sources.versioned import VersionedTable
from tests.brute_force import (
    get_latest_daily_rows,
    has_valid_coordinates,
    is_plausible_unit_price,
    get_latest_rows,
    table,
    get_usd_entry,
    value,
)
from tests.builders import add_rows, apartment, choice, day
from tests.compare import assert_same_rows, to_sorted_rows


def is_held_out(row: dict) -> bool:
    return (row["slug"] or "").endswith(("0", "1"))


def features(row: dict) -> tuple:
    columns = ("serie", "district", "micro_district", "condition", "toilet", "year")
    return (*(row[column] for column in columns), value(row["ceiling_height"]))


def load_latest_apartments(data_dir) -> list[dict]:
    return get_latest_rows(table(data_dir, "apartment_listings"))


def test_price_model_beats_median_baseline_and_saves_full_pipeline(
    spark, any_dir, tmp_path
):
    training, held_out = [], []
    for row in load_latest_apartments(any_dir):
        area, price = (
            value(row["square"]) or 0,
            value(get_usd_entry(row).get("price")) or 0,
        )
        if area > 0 and is_plausible_unit_price(price / area):
            (held_out if is_held_out(row) else training).append(
                (row["slug"], price / area)
            )
    listings_df = read_listings(spark, any_dir, APARTMENTS)
    results = to_sorted_rows(train_and_test(listings_df, str(tmp_path)))
    assert_same_rows([row[:2] for row in results], held_out)
    assert all(0 < predicted < math.inf for *_, predicted in results)

    mae = fmean(abs(predicted - actual) for _, actual, predicted in results)
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["model_error"] == pytest.approx(mae)
    if len(training) >= 500:
        baseline = median(price for _, price in training)
        assert mae <= 0.8 * fmean(abs(baseline - actual) for _, actual in held_out)
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(listings_df)
    assert scored_df.filter("prediction > 0").count() == listings_df.count()


def test_predictions_are_versioned_on_feature_changes(spark, any_dir, tmp_path):
    listings_df = read_listings(spark, any_dir, APARTMENTS)
    score_snapshots(
        listings_df.filter(listings_df.snapshot_date < day(3)), str(tmp_path)
    )
    versions = to_sorted_rows(score_snapshots(listings_df, str(tmp_path)))
    assert len(list(tmp_path.glob("models/model-*"))) == 1

    rows = table(any_dir, "apartment_listings")
    days = sorted({row["snapshot_date"] for row in rows})
    rows_by_key = {
        (row["slug"], days.index(row["snapshot_date"])): row
        for row in get_latest_daily_rows(rows)
    }
    features_by_key = {key: features(row) for key, row in rows_by_key.items()}
    predictions, price_by_features = {}, {}
    for slug, price, start, end, is_current in versions:
        start_run, end_run = days.index(start.date()), (
            days.index(end.date()) if end else len(days)
        )
        (version_features,) = {
            features_by_key[slug, run] for run in range(start_run, end_run)
        }
        assert version_features not in (
            features_by_key.get((slug, start_run - 1)),
            features_by_key.get((slug, end_run)),
        )
        assert is_current == (
            end is None
        ) and 0 < price == price_by_features.setdefault(version_features, price)
        predictions |= {(slug, run): price for run in range(start_run, end_run)}
    assert predictions.keys() == rows_by_key.keys()

    targets = {
        key: get_usd_entry(row).get("m2_price") for key, row in rows_by_key.items()
    }
    targets = {
        key: target
        for key, target in targets.items()
        if is_plausible_unit_price(target)
    }
    training = [target for (_, run), target in targets.items() if run == 0]
    if len(training) >= 500:
        unseen_keys = [key for key in targets if (key[0], 0) not in rows_by_key]
        baseline = median(training)
        mae = fmean(abs(predictions[key] - targets[key]) for key in unseen_keys)
        assert mae <= 0.85 * fmean(abs(baseline - targets[key]) for key in unseen_keys)


def test_plot_model_error_is_bounded_by_per_purpose_median_baseline(spark, any_dir):
    training, held_out = [], []
    for row in get_latest_rows(table(any_dir, "plot_listings")):
        price = get_usd_entry(row).get("are_price") or 0
        codes = row["document"] or ()
        has_purpose = None not in codes and (6 in codes) != (7 in codes)
        if (
            has_purpose
            and 50 <= price <= 80_000
            and (value(row["land_square"]) or 0) > 0
        ):
            sample = (
                row["slug"],
                "sown" if 7 in codes else "construction",
                float(price),
            )
            (held_out if is_held_out(row) else training).append(sample)
    results = to_sorted_rows(plot_price_model(spark, any_dir))
    assert_same_rows([row[:3] for row in results], held_out)
    log_mae = fmean(
        abs(math.log(predicted / actual)) for *_, actual, predicted in results
    )
    if len(training) >= 100:
        medians = {
            purpose: median(
                p for _, train_purpose, p in training if train_purpose == purpose
            )
            for _, purpose, _ in held_out
        }
        baseline_log_mae = fmean(
            abs(math.log(medians[purpose] / actual)) for _, purpose, actual in held_out
        )
        assert log_mae <= (0.9 if len(training) >= 1_000 else 1.2) * baseline_log_mae


def test_kitchen_model_beats_rule_based_imputation(spark, any_dir):
    valid_rows = []
    for row in load_latest_apartments(any_dir):
        area, kitchen_area = value(row["square"]) or 0, value(row["kitchen_square"])
        role = (
            "missing"
            if (kitchen_area or 0) <= 0
            else "held_out" if is_held_out(row) else None
        )
        valid_rows += (
            [(row["slug"], role, area, kitchen_area)] if 10 <= area <= 500 else []
        )
    results = to_sorted_rows(learned_kitchen_imputation(spark, any_dir))
    assert_same_rows(
        [row[:4] for row in results], [row for row in valid_rows if row[1]]
    )
    assert all(0 < predicted <= area for _, _, area, _, predicted in results)

    def impute_by_rule(area: int) -> int:
        return 15 if area > 120 else 6 if area < 70 else (area * 15 + 50) // 100

    if len(valid_rows) - len(results) >= 300:
        held_out = [row[2:] for row in results if row[1] == "held_out"]
        mae = fmean(
            abs(predicted - kitchen_area) for _, kitchen_area, predicted in held_out
        )
        assert mae <= 0.8 * fmean(
            abs(impute_by_rule(int(area)) - kitchen_area)
            for area, kitchen_area, _ in held_out
        )


def test_micro_districts_are_inferred_from_coordinates(spark, any_dir):
    geolocated_rows = {
        row["slug"]: row
        for row in load_latest_apartments(any_dir)
        if has_valid_coordinates(row)
    }
    expected, training_labels = [], []
    for slug, row in geolocated_rows.items():
        label = row["micro_district"]
        if label is None or is_held_out(row):
            expected.append((slug, "missing" if label is None else "held_out", label))
        else:
            training_labels.append(label)
    results = to_sorted_rows(fill_micro_district(spark, any_dir))
    prediction_by_coordinates = {}
    assert_same_rows([row[:3] for row in results], expected)
    for slug, _, _, predicted in results:
        coordinates = (
            geolocated_rows[slug]["longitude"],
            geolocated_rows[slug]["latitude"],
        )
        assert (
            predicted in training_labels
            and predicted
            == prediction_by_coordinates.setdefault(coordinates, predicted)
        )
    if len(training_labels) >= 500:
        assert (
            fmean(
                actual == predicted
                for _, role, actual, predicted in results
                if role == "held_out"
            )
            >= 0.7
        )


def test_segments_are_compact_and_centroids_are_saved(spark, any_dir, tmp_path):
    expected = [
        (
            row["slug"],
            value(row["square"]) or 0,
            get_usd_entry(row).get("m2_price"),
            row["year"] or 0,
        )
        for row in load_latest_apartments(any_dir)
    ]
    expected = [
        r
        for r in expected
        if 10 <= r[1] <= 500 and is_plausible_unit_price(r[2]) and 1900 <= r[3] <= 2030
    ]
    results = to_sorted_rows(
        segment_market(read_listings(spark, any_dir, APARTMENTS), tmp_path)
    )
    assert_same_rows([row[:4] for row in results], expected)
    segments = np.array([row[4] for row in results])
    sizes = dict(
        VersionedTable(spark, tmp_path).read().select("segment", "listings").collect()
    )
    assert sizes == {segment: (segments == segment).sum() for segment in set(segments)}

    if len(results) >= 500:
        points = np.array(
            [(math.log(row[1]), math.log(row[2]), row[3]) for row in results]
        )
        points = (points - points.mean(0)) / points.std(0)
        assert set(segments) == set(range(8))
        centroids = np.array(
            [points[segments == segment].mean(0) for segment in range(8)]
        )
        assert ((points - centroids[segments]) ** 2).sum() <= 0.38 * (points**2).sum()
        assert (
            ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
        ).mean() >= 0.95


def test_segmentation_handles_fewer_apartments_than_segments(spark, tmp_path):
    rows = [
        apartment(n, 0, f"flat-{n}", square=50 + n % 2, year=2000 + n % 2)
        for n in range(3)
    ]
    results = to_sorted_rows(
        market_segments(spark, add_rows(tmp_path, apartment_listings=rows))
    )
    first_segment, other_segment, duplicate_segment = (row[-1] for row in results)
    assert first_segment == duplicate_segment != other_segment


def raise_prices(row: dict) -> None:
    entry = get_usd_entry(row)
    if "m2_price" in entry and value(entry["price"]):
        entry["price"] = choice(value(entry["price"]) * 1.2)
    elif entry.get("are_price"):
        entry["are_price"] *= 2


@pytest.mark.parametrize(
    ("job", "source", "tamper"),
    [
        (train_price_model, "apartment_listings", raise_prices),
        (plot_price_model, "plot_listings", raise_prices),
        (
            fill_micro_district,
            "apartment_listings",
            lambda row: row.update(micro_district="Moon"),
        ),
        (
            learned_kitchen_imputation,
            "apartment_listings",
            lambda row: row.update(kitchen_square=choice(1)),
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_dir, tmp_path, job, source, tamper
):
    rows = table(data_dir, source)
    for row in filter(is_held_out, rows):
        tamper(row)
    before = {row[0]: row[-1] for row in to_sorted_rows(job(spark, data_dir))}
    after = {
        row[0]: row[-1]
        for row in to_sorted_rows(job(spark, add_rows(tmp_path, **{source: rows})))
    }
    common_slugs = before.keys() & after.keys()
    assert len(common_slugs) > len(before) / 2
    assert_same_rows(
        [(s, after[s]) for s in common_slugs], [(s, before[s]) for s in common_slugs]
    )


@pytest.mark.parametrize(
    ("prices", "expected"), [([40_000], 800), ([20_000, 80_000], 800)]
)
def test_price_model_trains_without_informative_features(
    spark, tmp_path, prices, expected
):
    rows = [
        apartment(n, 0, f"flat-{n}", price)
        for n, price in enumerate([50_000, *prices], 1)
    ]
    results_df = train_price_model(spark, add_rows(tmp_path, apartment_listings=rows))
    assert_same_rows(results_df, [("flat-1", 1_000.0, float(expected))], tolerance=1e-6)


@pytest.mark.parametrize(
    "job", [train_price_model, learned_kitchen_imputation, market_segments]
)
def test_models_handle_identical_apartments(spark, tmp_path, job):
    rows = [
        apartment(n, 0, f"flat-{n}", year=2000, kitchen_square=choice(9))
        for n in range(6)
    ]
    input_dir = add_rows(tmp_path, apartment_listings=rows)
    (prediction,) = {row[-1] for row in to_sorted_rows(job(spark, input_dir))}
    expected = {
        train_price_model: 1_000,
        learned_kitchen_imputation: 9,
        market_segments: 0,
    }
    assert prediction == pytest.approx(expected[job])
