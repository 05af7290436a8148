"""Text reports: company-name variants and occurrence-reason categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitstar.functions.parsing import lenient_int, run_ts
from transitstar.functions.text import has_replacement_char, normalize_reason, without_accents
from transitstar.operators.ingest import parse_records
from transitstar.operators.similarity import near_texts, nearest_text
from transitstar.plans.model import OPERATOR_DATASET
from transitstar.sources.lake import shared_dir
from transitstar.sources.landing import Landing

# Legal forms and branches written after a name, which do not change which company it means.
NAME_SUFFIXES = r"(?:[\s;,-]*(?:\(filial\)|\(matriz\)|\bunidade \p{L}+|\bgaragem \d+|\bltda\.?|\bs/a|\bs\.a\.|\beireli|\bepp|\bme))+\z"
# Share of the rows of unregistered names that a spelling must have for others to be matched with it.
COMMON_SHARE = 0.001


def name_key(c: Column) -> Column:
    """A company name without what doesn't tell companies apart: case, accents, spacing and suffixes."""
    folded = normalize_reason(F.regexp_replace(c, "\u00a0", " "))
    return F.trim(F.regexp_replace(without_accents(folded), NAME_SUFFIXES, ""))


def masked_key(c: Column) -> Column:
    """:func:`name_key`, but with ``?`` for each letter that a wrong encoding would have replaced by U+FFFD."""
    folded = normalize_reason(F.regexp_replace(c, "\u00a0", " "))
    return F.trim(F.regexp_replace(F.regexp_replace(folded, NAME_SUFFIXES, ""), r"[^\x00-\x7f]", "?"))


def company_spellings(landing: Landing) -> DataFrame:
    """Every spelling of a company name by ``source``: register runs, landed register files and inspectors' reports.

    With the integer codes it came with, its first and last register run and its rows.
    """
    none = F.lit(None).cast("string")
    register = landing.table("operator_snapshots").select(
        F.lit("register").alias("source"), F.when(run_ts(F.col("run_id")).isNotNull(), F.col("run_id")).alias("run_id"),
        "tipo_de_dia", F.col("descricao").alias("nome"),
    )
    lines = landing.table("raw_lines").where(F.col("dataset") == OPERATOR_DATASET)
    files = parse_records(lines).select(F.lit("file"), none, "tipo_de_dia", "descricao")
    reports = landing.table("occurrence_reports").select(F.lit("report"), none, none, "empresa_informada")
    return register.union(files).union(reports).where("nome is not null").groupBy("nome", "source").agg(
        F.sort_array(F.collect_set(lenient_int(F.col("tipo_de_dia")))).alias("codes"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count(F.lit(1)).alias("rows"),
    )


def _matched(names: DataFrame, references: DataFrame) -> DataFrame:
    """``nome`` and the ``name_key`` of the nearest reference; names with damaged letters are compared without them."""
    plain, damaged = names.where(~F.col("damaged")), names.where("damaged")
    near = nearest_text(plain.select(F.col("key").alias("text")), references.select(F.col("key").alias("text")))
    found = plain.join(near, plain["key"] == near["text"]).select("nome", F.col("reference").alias("name_key"))
    near = nearest_text(damaged.select(F.col("masked").alias("text")), references.select(F.col("masked").alias("text")))
    keys = references.groupBy(F.col("masked").alias("reference")).agg(F.min("key").alias("name_key"))
    return found.union(damaged.join(near.join(keys, "reference"), damaged["masked"] == F.col("text")).select("nome", "name_key"))


def company_groups(spellings: DataFrame) -> DataFrame:
    """``nome`` and ``name_key`` of every spelling: equal keys mean one company.

    Spellings are compared with a limited number of reference names, not with each other, so a company that is spelled in
    very many ways costs no more for each. First, those are the names of the register. What is like none of them is
    compared with the names that are common among the rest, such as those of companies that never registered. Names
    without a letter (``?``, empty) have no key.
    """
    shared_dir(spellings.sparkSession)
    names = spellings.groupBy("nome").agg(F.sum("rows").alias("rows"), F.max(F.col("source") != "report").alias("registered"))
    names = names.select(
        "nome", "rows", "registered", name_key(F.col("nome")).alias("key"), masked_key(F.col("nome")).alias("masked"),
        has_replacement_char("nome").alias("damaged"),
    ).checkpoint()
    lettered = names.where(F.col("key").rlike(r"\p{L}"))
    own = lettered.where("registered").select("nome", F.col("key").alias("name_key"))
    found = own.union(_matched(lettered.where(~F.col("registered")), lettered.where("registered"))).checkpoint()

    others = lettered.join(found, "nome", "left_anti").checkpoint()
    least = max(2, COMMON_SHARE * (others.agg(F.sum("rows")).first()[0] or 0))
    common = others.groupBy("key").agg(F.sum("rows").alias("n"), F.min("masked").alias("masked")).where(F.col("n") >= least)
    texts = common.select(F.col("key").alias("text"))
    size = common.select("key", "n")
    rivals = near_texts(texts, texts).where("distance > 0")
    rivals = rivals.join(size.toDF("text", "own"), "text").join(size.toDF("reference", "other"), "reference")
    minor = rivals.where("other > own or other = own and reference < text").select(F.col("text").alias("key"))
    found = found.union(_matched(others, common.join(minor, "key", "left_anti")))
    return names.select("nome", "key").join(found, "nome", "left").select(
        "nome", F.coalesce("name_key", F.when(F.col("key").rlike(r"\p{L}"), F.col("key"))).alias("name_key")
    )


def company_codes(spellings: DataFrame) -> DataFrame:
    """``nome`` and ``codigo_empresa`` of every spelling whose company came with exactly one code."""
    grouped = spellings.join(company_groups(spellings).where("name_key is not null"), "nome")
    companies = grouped.groupBy("name_key").agg(F.array_distinct(F.flatten(F.collect_set("codes"))).alias("codes"))
    single = companies.where(F.size("codes") == 1).select("name_key", F.col("codes")[0].alias("codigo_empresa"))
    return grouped.select("nome", "name_key").distinct().join(single, "name_key").select("nome", "codigo_empresa")


def operator_name_fuzzy_match(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spellings of company names that mean the same company, in register runs, landed files and inspectors' reports.

    Case, accents, spacing, suffixes, damaged letters and a few typing errors don't matter. One row per company and spelling, for
    companies with two or more: where it was seen, the codes it came with, its first and last register run, its
    rows, and all codes that the company's spellings came with (``company_codes``).
    """
    spellings = company_spellings(Landing(spark, landing_dir))
    grouped = spellings.join(company_groups(spellings).where("name_key is not null"), "nome")
    companies = grouped.groupBy("name_key").agg(
        F.countDistinct("nome").alias("variants"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("company_codes"),
    )
    return grouped.join(companies.where("variants >= 2"), "name_key").select(
        "name_key", "nome", "source", "codes", "first_run", "last_run", "rows", "variants", "company_codes"
    )


# Cause categories and the words that mark them, checked in this order; a
# cause matching none is "outros".
REASON_CATEGORIES = (
    ("mecanica", r"pane|mec.nica|el.+trica|pneu|para-brisa|porta travada|combust.vel|recolhido"),
    ("pessoal", r"motorista"),
    ("equipamento", r"validador"),
    ("transito", r"congestionamento|acidente|tr.nsito|desvio|obra|interditad"),
    ("clima", r"alagamento|.rvore|chuva"),
    ("seguranca", r"policial|manifesta"),
    ("passageiros", r"passageiro|superlota"),
    ("operacao", r"atraso|ponto de controle|evento"),
)
NO_REASON = "sem_justificativa"
OTHER = "outros"


def reason_category(c: Column) -> Column:
    """Category of one folded cause text."""
    out = None
    for name, pattern in REASON_CATEGORIES:
        cond = c.rlike(pattern)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(OTHER))


def reason_causes(c: Column | str) -> Column:
    """The causes a reason text names: an inspector's report lists several, split on ``;``, ``.`` and `` - ``."""
    folded = F.regexp_replace(normalize_reason(c), r"^relato do fiscal:\s*", "")
    parts = F.split(folded, r"\s*(?:;|\.|\s-\s)\s*", -1)
    return F.filter(parts, lambda p: p != "")


def main_category(c: Column | str) -> Column:
    """Category of the cause that a reason text names first."""
    cause = F.try_element_at(reason_causes(c), F.lit(1))
    return F.when(cause.isNull(), F.lit(NO_REASON)).otherwise(reason_category(cause))


def occurrence_reason_categories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trips per cause category of their free-text occurrence reason.

    A reason naming causes of several categories counts once in each.
    ``mentions`` counts causes, ``not_run`` and ``interrupted`` the trips
    marked ``VN`` and ``VI``, and ``catalog_codes`` the interruption codes
    whose catalogue description falls in the category.
    """
    landing = Landing(spark, landing_dir)
    trips = landing.trip_log().select("ocorrencia", "justificativa")
    per_reason = trips.groupBy("justificativa").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ocorrencia") == "VN", 1)).alias("vn"),
        F.count(F.when(F.col("ocorrencia") == "VI", 1)).alias("vi"),
    )
    causes = per_reason.select(
        "n", "vn", "vi", "justificativa",
        F.explode_outer(reason_causes(F.col("justificativa"))).alias("cause"),
    ).withColumn(
        "category", F.when(F.col("cause").isNull(), F.lit(NO_REASON)).otherwise(reason_category(F.col("cause")))
    )
    per_category = causes.groupBy("justificativa", "category").agg(
        F.first("n").alias("n"), F.first("vn").alias("vn"), F.first("vi").alias("vi"),
        F.count("cause").alias("mentions_in_reason"),
    )
    summary = per_category.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.sum(F.col("mentions_in_reason") * F.col("n")).cast("bigint").alias("mentions"),
        F.sum("vn").cast("bigint").alias("not_run"),
        F.sum("vi").cast("bigint").alias("interrupted"),
        F.countDistinct("justificativa").alias("distinct_reasons"),
    )
    catalog = landing.table("interruption_codes").select(
        "codigo_evento", F.explode(reason_causes(F.col("descricao"))).alias("cause")
    ).select("codigo_evento", reason_category(F.col("cause")).alias("category")).groupBy("category").agg(
        F.countDistinct("codigo_evento").alias("catalog_codes")
    )
    return summary.join(catalog, "category", "full_outer").select(
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("trips", "mentions", "not_run", "interrupted", "distinct_reasons", "catalog_codes")],
    )

