"""Two builds into one lake, the second after the company register changed."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from transitstar.functions.keys import surrogate_key
from transitstar.functions.parsing import lenient_int
from transitstar.plans import build
from transitstar.sources.lake import Lake
from transitstar.sources.landing import Landing

FIRST = dt.datetime(2025, 10, 16, 3, tzinfo=dt.timezone.utc)
SECOND = dt.datetime(2025, 10, 23, 3, tzinfo=dt.timezone.utc)


def _second_drop(spark, sf0001, folder):
    """A copy of the smallest drop with a changed register file: one company gone, one made-up company added."""
    os.makedirs(folder)
    for f in os.listdir(sf0001):
        if f.endswith(".parquet") and f != "raw_lines.parquet":
            shutil.copy(os.path.join(sf0001, f), os.path.join(folder, f))
    lines = Landing(spark, sf0001).table("raw_lines")
    register = (F.col("source_file") == "empresa_operadora.csv") & (F.col("line_no") > 1)
    code = lenient_int(F.split("line", ";")[0])
    dropped = lines.where(register).agg(F.min(code)).first()[0]
    kept = lines.where(~(register & code.eqNullSafe(F.lit(dropped))))
    new = spark.createDataFrame([("empresa_operadora.csv", "empresa_operadora", 9999, "991;Viação Teste Nova")], lines.schema)
    kept.unionByName(new).write.parquet(os.path.join(folder, "raw_lines.parquet"))
    return str(dropped)


def test_second_load_follows_register_change(spark, sf0001, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), databases={k: f"{k}_e2e" for k in ("bronze", "silver", "gold", "common")})
    build.run_layers(lake, Landing(spark, sf0001), "all", FIRST)
    dim_name, fact_name = lake.name("gold", "dim_empresa"), lake.name("gold", "fato_viagem")
    first_codes = {r[0] for r in lake.table(dim_name).select("codigo_empresa").collect()}

    second_dir = str(tmp_path / "drop2")
    dropped_code = _second_drop(spark, sf0001, second_dir)
    build.run_layers(lake, Landing(spark, second_dir), "all", SECOND, restore_prior=False)

    dim = {r["codigo_empresa"]: r for r in lake.table(dim_name).collect()}
    # The second build merged into the stored dimension: rows the first build kept stay.
    kept_first = {c for c in first_codes if c is not None} - {dropped_code}
    assert {c for c in dim if c is not None} >= kept_first | {"991", "UNKNOWN"}
    assert dropped_code in first_codes and dropped_code not in dim
    assert "991" in dim and dim["991"]["nome_empresa"] == "Viação Teste Nova"
    assert sum(1 for r in dim.values() if r["sk_empresa"] == -1) == 1
    expected_sk = spark.range(1).select(surrogate_key(F.lit("991"))).first()[0]
    assert dim["991"]["sk_empresa"] == expected_sk

    trips = Landing(spark, second_dir).trip_log()
    fact = lake.table(fact_name)
    assert fact.count() == trips.count()
    gone = trips.where(F.col("empresa_operadora") == dropped_code).count()
    sk_gone = spark.range(1).select(surrogate_key(F.lit(dropped_code))).first()[0]
    assert fact.where(F.col("sk_empresa") == sk_gone).count() == 0
    assert gone == 0 or fact.where(F.col("sk_empresa") == -1).count() >= gone
    runs = {r[0] for r in lake.table(lake.name("bronze", "mapa_controle_operacional")).select("run_id").distinct().collect()}
    assert runs == {"2025-10-16T03-00-00Z", "2025-10-23T03-00-00Z"}
