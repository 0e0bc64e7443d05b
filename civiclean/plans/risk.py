"""Area risk: how far housing conditions in an area predict shootings there.

Areas are grid cells ``AREA_M`` metres high and narrower towards the poles. Every building
sits at its most common coordinate pair and brings its current
violations (one row per violation, from the latest snapshot); every
shooting incident sits at its most common coordinate pair. Per area the
job counts open violations, their mean severity and the incidents, then
fits incidents = intercept + slope * open violations by least squares
over all areas (a handful of sums, so the fit is one aggregate). An
area's risk score is its predicted incident count over the mean
prediction: above 1 means its housing conditions point to more shootings
than the typical area.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclean.operators.skew import join_in_slices
from civiclean.session import materialize
from civiclean.plans.violations import EARTH_RADIUS_M, building_points, incident_points, violation_latest_state

AREA_M = 500.0


def _area(df: DataFrame, deg: float) -> DataFrame:
    return df.withColumn("area_y", F.floor(F.col("lat") / deg).cast("long")) \
             .withColumn("area_x", F.floor(F.col("lon") / deg).cast("long"))


def violation_area_risk_score(spark: SparkSession, root: str, area_m: float = AREA_M) -> DataFrame:
    """Per area: open violations, mean severity, incidents, predicted incidents and risk score."""
    deg = math.degrees(area_m / EARTH_RADIUS_M)
    buildings = _area(building_points(spark, root), deg)
    state = violation_latest_state(spark, root).where(F.col("building_id").isNotNull())
    placed = join_in_slices(state, buildings.select("building_id", "area_y", "area_x", "lat", "lon"), "building_id", ["violation_id"])
    housing = (placed
               .groupBy("area_y", "area_x").agg(
                   F.count_distinct("building_id").alias("n_buildings"),
                   F.count_if(F.col("violation_status") == 1).alias("n_open_violations"),
                   F.avg(F.when(F.col("severity") >= 0, F.col("severity"))).alias("mean_severity"),
                   F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon")))
    shootings = (_area(incident_points(spark, root), deg)
                 .groupBy("area_y", "area_x").agg(
                     F.count(F.lit(1)).alias("n_incidents"), F.avg("lat").alias("incident_lat"), F.avg("lon").alias("incident_lon")))
    # An area with incidents alone counts too, with no violations.
    areas = housing.join(shootings, ["area_y", "area_x"], "full").withColumns({
        "center_lat": F.coalesce("center_lat", "incident_lat"), "center_lon": F.coalesce("center_lon", "incident_lon")})
    areas = areas.drop("incident_lat", "incident_lon").fillna(0, ["n_buildings", "n_open_violations", "n_incidents"])
    # One row per area, read by both the fit and the scoring: written once.
    areas = materialize(areas, "risk-areas")
    x, y = F.col("n_open_violations").cast("double"), F.col("n_incidents").cast("double")
    fit = areas.agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.covar_pop(x, y).alias("cxy"),
                    F.var_pop(x).alias("vx"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    # The fit is one row; its values enter as scalar subqueries.
    fit = fit.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"), "my")
    mean = fit.select("my").scalar()
    scored = areas.withColumn("predicted_incidents", fit.select("intercept").scalar() + fit.select("slope").scalar() * x)
    score = F.when(mean > 0, F.col("predicted_incidents") / mean)
    return scored.select(
        F.concat_ws(":", "area_y", "area_x").alias("area_id"), "center_lat", "center_lon", "n_buildings",
        "n_open_violations", "mean_severity", "n_incidents", "predicted_incidents", score.alias("risk_score"))
