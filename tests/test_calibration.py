import numpy as np
from pyspark.sql import functions as F

from panelkit.operators.weights import rake
from panelkit.plans import weights


def test_raking_reaches_both_margins_and_leaves_empty_groups():
    draw = np.random.default_rng(2)
    cells = draw.uniform(1, 9, 30)
    rows, columns = np.repeat(np.arange(5), 6), np.tile(np.arange(6), 5)
    cells[rows == 4] = 0
    target = draw.uniform(10, 90, 30) * (rows < 4)
    margins = [(g, np.bincount(g, target)) for g in (rows, columns)]
    scaled = cells * rake(cells, margins, 200)
    for group, wanted in margins:
        assert np.allclose(np.bincount(group, scaled), wanted)


def test_weights_add_up_to_the_population(spark, sf001):
    """Each participant is scaled one by one here, cycle by cycle, with the groups taken from the result."""
    out = weights.calibrate_weights(spark, sf001)
    homes = weights.households_with_area(spark, sf001).select("household_id", "previous_design_weight")
    people = weights.table(spark, sf001, "participants").select("participant_id", "household_id")
    rows = out.join(people, "participant_id").join(homes, "household_id").toPandas()
    areas = weights.table(spark, sf001, "areas").na.fill(0).toPandas()
    weight = rows["previous_design_weight"].to_numpy(float)
    letters = {"Male": "m", "Female": "f"}

    def wanted(key):
        region, sex, band = key
        low, _, high = band.replace("+", "-200").partition("-")
        ages = [f"{letters[sex]}{a}" for a in range(0, 90, 5) if int(low) <= a <= int(high)]
        return areas.loc[areas["region_code"] == region, ages].to_numpy().sum()

    ages = [f"{s}{a}" for s in "mf" for a in range(0, 90, 5)]
    by_area = areas.groupby("survey_area_code")[ages].sum().sum(axis=1)
    for _ in range(weights.CALIBRATION_CYCLES):
        sums = rows.assign(w=weight).groupby("survey_area_code")["w"].transform("sum")
        weight = weight * rows["survey_area_code"].map(by_area).to_numpy() / sums.to_numpy()
        groups = rows.assign(w=weight).groupby(["region_code", "sex", "age_band"])
        share = {key: wanted(key) / g["w"].sum() for key, g in groups}
        weight = weight * np.array([share[key] for key in zip(rows["region_code"], rows["sex"], rows["age_band"])])
    assert len(rows) == out.select("participant_id").distinct().count() > 100
    assert np.allclose(rows["calibrated_weight"], weight)
    assert out.where(F.col("calibrated_weight") < 0).count() == 0
