"""Results for a noisy station are the same whether it is processed in one task or split into blocks."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from loadloom.domain import POWER, STEPS_PER_WEEK
from loadloom.models.boosting import feature_gains
from loadloom.models.stations import estimate_median, build_histogram
from loadloom.operators.groups import BLOCK_ROWS_SETTING
from loadloom.plans import features
from loadloom.plans.training import TrainingJob
from loadloom.sources.feeds import HOLIDAYS, READINGS
from tests.comparing import assert_same_table
from tests.making import with_sequential_ids, readings, write_table


def write_noisy_station(folder, weeks: int) -> str:
    """Write synthetic readings with spikes, missing values and noise.

    The noise grows over time so that no block's residuals are representative of the whole station.
    """
    rng = np.random.default_rng(0)
    rows = readings("noisy", weeks * STEPS_PER_WEEK)
    for i, row in enumerate(rows):
        row[POWER] *= rng.normal(1, 0.3 * i / len(rows)) * rng.choice(
            [1, 6, np.nan], p=[0.97, 0.01, 0.02]
        )
    write_table(folder, READINGS, with_sequential_ids(rows))
    write_table(folder, HOLIDAYS, [])
    return str(folder)


def gains(spark, folder: str):
    job = TrainingJob.on_tables(spark, folder)
    return feature_gains(job.series, job.holidays, max_trees=2).where("gain > 0")


def week_model(spark, folder: str):
    models_df = TrainingJob.on_tables(spark, folder).train()
    return models_df.select(
        "loss", "features.name", "features.std", "upper_bounds", "shapes", "slopes"
    )


# Maps each query to (weeks of station history, rows per block).
CASES = {
    gains: (8, 600),
    week_model: (14, 2 * STEPS_PER_WEEK + 1),
    features.stl_decomposition: (45, 5 * STEPS_PER_WEEK + 1),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures of (split, unsplit) results. Query planning dominates their runtime, so they run concurrently."""

    def run_split_and_unsplit(query, folder, rows_per_block):
        small_block_session = spark.newSession()
        small_block_session.conf.set(BLOCK_ROWS_SETTING, str(rows_per_block))
        return (
            query(small_block_session, folder).toArrow(),
            query(spark, folder).toArrow(),
        )

    with ThreadPoolExecutor(len(CASES)) as pool:
        yield {
            query: pool.submit(
                run_split_and_unsplit,
                query,
                write_noisy_station(tmp_path_factory.mktemp("noisy"), weeks),
                rows_per_block,
            )
            for query, (weeks, rows_per_block) in CASES.items()
        }


@pytest.mark.parametrize("query", CASES)
def test_splitting_station_into_blocks_preserves_results(results, query):
    split, unsplit = results[query].result()
    assert len(unsplit) > 0
    assert_same_table(split, unsplit, tolerance=1e-6)


def test_histograms_are_mergeable_and_approximate_exact_median():
    values = np.random.default_rng(0).lognormal(-5, 2, 5000)
    merged_histogram = build_histogram(values[:100]) + build_histogram(values[100:])
    assert estimate_median(merged_histogram) == pytest.approx(
        estimate_median(build_histogram(values)), rel=1e-12
    )
    assert estimate_median(merged_histogram) == pytest.approx(
        np.median(values), rel=0.03
    )
