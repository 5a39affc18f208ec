"""A small synthetic inspection dataset in which each restaurant has its own failure probability.

It includes edge cases from real data: a hot key with a third of all records, exact duplicates, rows
missing a restaurant ID, score or location, and restaurants that were never inspected. There are no
complaint inspections, so that feature is constant.
"""

import random
from datetime import date, timedelta

from pyspark.sql import SparkSession

from platewatch import presets
from platewatch.schema import RECORD_FIELDS
from platewatch.sources.tables import table_path
from tests.support import make_records

CONSTANT_FEATURE = "is_complaint_inspection"


def generate_synthetic_records(num_restaurants: int = 160) -> list[dict]:
    rng, records = random.Random(1), []
    for i in range(num_restaurants):
        restaurant = {
            "camis": 40_000_000 + i,
            "dba": f"INVENTED DINER {i}",
            "boro": rng.choice(presets.BOROUGHS),
            "zipcode": rng.choice(["10001", "10002", "07030", None]),
            "cuisine_description": rng.choice(
                ["THAI", "DONUTS", "BASQUE", "CZECH", None]
            ),
            "latitude": rng.choice([0.0, None, *[40.5 + rng.random() / 3] * 8]),
            "longitude": -74 + rng.random() / 3,
        }
        mean_score = rng.uniform(3, 25)
        for _ in range(rng.randint(1, 7) if i else 2 * num_restaurants):
            inspection = {
                "inspection_date": date(2021, 1, 1) + timedelta(rng.randrange(1800)),
                "inspection_type": rng.choice(["Cycle Visit", "re-inspection", None]),
                "score": rng.choice(
                    [None, *[abs(round(rng.gauss(mean_score, 4)))] * 19]
                ),
            }
            for _ in range(rng.randint(1, 3)):
                code = rng.choice(
                    ["04L", "02B", "10F", "10F", "10B", "10B", "04l", None]
                )
                flag = (
                    presets.CRITICAL_FLAG if code in ("04L", "02B") else "NOT CRITICAL"
                )
                records.append(
                    {
                        **restaurant,
                        **inspection,
                        "violation_code": code,
                        "critical_flag": flag,
                    }
                )
    records += rng.sample(records, 20)
    records += [{**record, "camis": None} for record in rng.sample(records, 20)]
    never_inspected = {"inspection_date": date(1900, 1, 1)}
    return records + [{**never_inspected, "camis": 50_000_000 + i} for i in range(15)]


def write_synthetic_tables(spark: SparkSession, output_dir: str) -> None:
    """Write the synthetic records to `inspections` and a string-typed copy to `export_rows`."""
    records = make_records(spark, generate_synthetic_records())
    records.write.parquet(table_path(output_dir, "inspections"))
    export_df = records.selectExpr(
        "row_id", *(f"string({name}) AS {name}" for name in RECORD_FIELDS)
    )
    export_df.write.parquet(table_path(output_dir, "export_rows"))
