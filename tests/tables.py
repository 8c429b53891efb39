"""Write small, made-up tables in the declared schemas, one Parquet file per table."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from pricetrail import schemas

T0 = dt.datetime(2025, 3, 7, 10, 0, 0)


def write_table(spark, folder: str, name: str, rows: list[dict], file_name: str | None = None) -> str:
    """Write ``rows`` (missing fields are NULL) as ``folder/<name>.parquet`` (or ``file_name``)."""
    schema = schemas.TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    tmp = tempfile.mkdtemp(prefix="tbl-", dir=folder)
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(tmp + "/out")
    part = glob.glob(tmp + "/out/part-*.parquet")[0]
    target = os.path.join(folder, file_name or f"{name}.parquet")
    shutil.move(part, target)
    return target


def page(fetch_id: int, source: str, url: str, html: str | None, *, run_id: str = "r1", status: int | None = 200,
         error: str | None = None, attempt: int = 1, page_idx: int = 0, page_no: int | None = None,
         category_idx: int = 0, part_idx: int = 0, menu_idx: int | None = None, role: str = "listing",
         store: str | None = "Shop", seconds: int = 0) -> dict:
    return dict(fetch_id=fetch_id, source=source, store=store, part_idx=part_idx, category_idx=category_idx,
                menu_idx=menu_idx, page_idx=page_idx, page_no=page_no, url=url, role=role, run_id=run_id,
                attempt=attempt, status=status, error=error, html=html,
                fetched_at=T0 + dt.timedelta(seconds=seconds))


def empty_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write every table (empty unless given) into ``folder``."""
    for name in schemas.TABLES:
        write_table(spark, folder, name, tables.get(name, []))
    return folder
