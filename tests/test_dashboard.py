"""The dashboard cube against DuckDB's cube over documents that plain Python decodes."""

import duckdb
import pandas as pd
import pytest

from faultline.plans.dashboard import DASHBOARD_CUBE_SQL, error_dashboard_cube
from tests import model
from tests.compare import normalise, sort_key

PATHS = {"error_class": "Error.ClassName", "host_name": "Request.HostName", "ip": "Request.IpAddress", "account": "Request.QueryString.lac"}


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_cube(spark, request, table):
    root = request.getfixturevalue(table)
    rows = []
    for _, _, doc in model.documents(root):
        day = model.local_date(model.get(doc, "OccurredOn"))
        rows.append([day and day.isoformat(), *(model.as_text(model.get(doc, p)) for p in PATHS.values())])
    con = duckdb.connect()
    con.register("texts", pd.DataFrame(rows, columns=["day", *PATHS], dtype="object"))
    con.execute(f"CREATE VIEW documents AS SELECT day::DATE AS incident_date, {', '.join(PATHS)} FROM texts")
    expected = normalise(con.execute(DASHBOARD_CUBE_SQL).fetchall())
    found = normalise(error_dashboard_cube(spark, root).collect())
    assert sorted(found, key=sort_key) == sorted(expected, key=sort_key)
