"""Who reports to whom, directly or through other managers, and what each manager's team sells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.marts import salesperson_names
from tillflow.plans.workspace import new_work_dir
from tillflow.schema import TOTAL


def team_members(sales_team: DataFrame) -> DataFrame:
    """manager_id and member_id: each manager with themselves and everyone below them, once.

    A manager is anyone whom another person names as manager; names of unknown people count for
    nothing. Each step doubles the length of the chains found, so few steps reach the deepest one,
    and a circle of managers ends once it adds nobody.
    """
    known = sales_team.select(F.col("id").alias("manager_id"))
    direct = sales_team.where("manager_id != id").select("manager_id", F.col("id").alias("member_id")).join(known, "manager_id")
    managers = direct.select("manager_id")
    chains, found, before = direct.union(managers.select("manager_id", F.col("manager_id").alias("member_id"))), 0, -1
    while found != before:
        path = new_work_dir(sales_team.sparkSession, "teams")
        chains.distinct().write.parquet(path)
        teams = sales_team.sparkSession.read.parquet(path)
        found, before = teams.count(), found
        below = teams.select(F.col("manager_id").alias("between"), F.col("member_id").alias("below"))
        longer = teams.join(below, F.col("member_id") == F.col("between")).select("manager_id", "below")
        chains = teams.union(longer)
    return teams


def manager_team_sales(team_detail: DataFrame, sales_team: DataFrame) -> DataFrame:
    """Monthly sales of each manager's whole team.

    Sales are summed per salesperson and month first, so only those sums are repeated for the
    managers above a person.
    """
    sold = team_detail.groupBy(F.col("sales_person_id").alias("member_id"), "sales_month").agg(F.sum("total_cost").alias("total"))
    totals = (
        sold.join(team_members(sales_team), "member_id")
        .groupBy("manager_id", "sales_month")
        .agg(F.sum("total").cast(TOTAL).alias("total_sales"))
    )
    names = salesperson_names(sales_team).withColumnRenamed("sales_person_id", "manager_id")
    return totals.join(names, "manager_id").select("manager_id", "full_name", "sales_month", "total_sales")
