"""One job per warehouse output, each taking a session and the folder that holds
the registry tables and returning the result as a DataFrame.

Jobs are thin: they read the tables, build the layers they need (see
``Layers``) and call one operator. Parameters keep their documented defaults.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.clinical import robson_risk as robson_risk_class
from natalis.operators import checks as V
from natalis.operators import column_tests, history, late_registration, linkage, load_profile, surveillance
from natalis.operators import dimensions as D
from natalis.operators import fact as FT
from natalis.operators import marts as A
from natalis.operators import monitoring as M
from natalis.operators import reports as R
from natalis.operators import staging as S
from natalis.operators.star import with_birth_labels
from natalis.plans import builds, deliveries, incremental, risk_model
from natalis.plans.layers import StoredLayers, input_signature
from natalis.sources import registry_files as RF
from natalis.session import warehouse_dir
from natalis.sources import restartable, sinks, tables


# --- ingestion and staging ------------------------------------------------------------

def _raw_target(spark: SparkSession, base: str) -> str:
    """Where the files delivered to ``base`` are loaded: one folder for each source."""
    return f"{warehouse_dir(spark)}/registry_raw_{_source_id(tables.table_path(base, 'registry_lines'))}"


def registry_csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Append the accepted lines of delivered files to the raw births table, once per
    file (fields matched by header name), and return the table.

    Rejected lines and the counts of every file are stored beside it
    (``restartable.quarantined_lines`` and ``restartable.file_counts``).
    """
    return restartable.ingest_in_batches(spark, tables.read_registry_lines(spark, base), _raw_target(spark, base)).drop("loaded_at")


def deliveries_to_fact(spark: SparkSession, base: str) -> DataFrame:
    """Newly delivered files loaded into the raw table, staged and merged into the birth fact."""
    source = f"{_source_id(base)}_{input_signature(spark, tables.table_path(base, 'birth_records'))}"
    return deliveries.deliveries_to_fact(
        tables.read_birth_records(spark, base), tables.read_registry_lines(spark, base),
        f"{warehouse_dir(spark)}/entregas_{source}", f"fct_nascimentos_entregas_{source}")


def record_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each birth record with the period it was valid, written as a table."""
    layers = StoredLayers(spark, base)
    return sinks.materialize_table(history.record_history(layers.staged_with_load), f"historico_registros_{layers.signature}")


def late_registration_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Births per state and month, and how many there will be once late registrations are in."""
    return late_registration.late_registration_estimate(StoredLayers(spark, base).staged_with_load)


def profile_by_load_month(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the registry up to each load month, from summaries stored month by month."""
    layers = StoredLayers(spark, base)
    return load_profile.profile_by_load_month(load_profile.add_new_months(
        layers.staged_with_load, f"{warehouse_dir(spark)}/resumos_carga_{layers.signature}"))


def ingest_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: data, accepted, rejected and empty lines."""
    return RF.ingest_reconciliation(RF.classify_lines(tables.read_registry_lines(spark, base)))


def stage_births(spark: SparkSession, base: str) -> DataFrame:
    """Typed staged births (repeated ids kept), published as the ``stg_sinasc`` view."""
    return sinks.materialize_view(StoredLayers(spark, base).staged, "stg_sinasc")


def latest_record_per_id(spark: SparkSession, base: str) -> DataFrame:
    """One staged row per birth id: its most recently loaded delivery."""
    return StoredLayers(spark, base).latest


def extract_staging(spark: SparkSession, base: str) -> DataFrame:
    """The typed extract in staged names and types."""
    return S.extract_staging(tables.read_birth_extract(spark, base))


def null_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows with implausible ages and weights set to NULL."""
    staged = StoredLayers(spark, base).staged
    return S.null_out_of_range(staged).select("id_nascimento", "idade_mae", "peso")


def stage_labelled(spark: SparkSession, base: str) -> DataFrame:
    """Documented staging variant with date parts and documented codebook labels."""
    return S.stage_labelled(StoredLayers(spark, base).staged).select(
        "id_nascimento", "idade_mae", "peso", "ano", "mes", "dia", "estado_civil",
        "escolaridade", "duracao_gestacao")


def documented_fact(spark: SparkSession, base: str) -> DataFrame:
    """Documented flat fact built from the labelled staging variant."""
    return FT.documented_fact(S.stage_labelled(StoredLayers(spark, base).staged))


# --- fact -----------------------------------------------------------------------------

def fact_build(spark: SparkSession, base: str) -> DataFrame:
    """Build the birth fact and write it partitioned by year and month, sorted by
    state within (a full refresh), and publish it as the ``fct_nascimentos`` view.

    The fact is built from the stored latest delivery per birth, so the births
    and their municipality metrics (the two sides of the enrichment join) read
    one stored table instead of each de-duplicating the raw rows. Later jobs of
    the session read this stored fact.
    """
    return sinks.materialize_view(StoredLayers(spark, base).refresh_fact(), "fct_nascimentos")


def birth_risk_classes(spark: SparkSession, base: str) -> DataFrame:
    """Weight category, age band, region and risk indicator of every latest birth."""
    latest = StoredLayers(spark, base).latest
    cols = FT.risk_classes(latest)
    return latest.select("id_nascimento", *[c.alias(n) for n, c in cols.items()])


def birth_clinical_flags(spark: SparkSession, base: str) -> DataFrame:
    """WHO weight class, term class, maternal risk, flags and score of every latest birth."""
    latest = StoredLayers(spark, base).latest
    cols = FT.clinical_classes(latest)
    return latest.select("id_nascimento", *[c.alias(n) for n, c in cols.items()])


def municipality_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per birth municipality, name and state: births, means, counts and rates."""
    return FT.municipality_metrics(StoredLayers(spark, base).fact)


def municipality_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Municipality metrics and risk class attached to every qualifying birth."""
    return StoredLayers(spark, base).fact.select(
        "id_nascimento", "cod_municipio_nasc", *FT.ENRICH_COLUMNS)


# --- labels of the star ---------------------------------------------------------------

def _labels(spark: SparkSession, base: str, names: tuple[str, ...]) -> DataFrame:
    return with_birth_labels(StoredLayers(spark, base).latest).select("id_nascimento", *names)


def maternal_age_detail(spark: SparkSession, base: str) -> DataFrame:
    """Eight-band maternal age and obstetric age risk of every latest birth."""
    return _labels(spark, base, ("faixa_etaria_detalhada", "risco_obstetrico_idade"))


def maternal_social_profile(spark: SparkSession, base: str) -> DataFrame:
    """Schooling, marital status, race, social vulnerability and demographic segment."""
    return _labels(spark, base, ("nivel_escolaridade", "situacao_civil", "raca_cor",
                                 "vulnerabilidade_social", "segmento_demografico_completo"))


def maternal_care_profile(spark: SparkSession, base: str) -> DataFrame:
    """Prenatal adequacy, care profile, reproductive history and four maternal flags."""
    return _labels(spark, base, ("adequacao_prenatal", "experiencia_reprodutiva_total",
                                 "classificacao_gestacional", "perfil_parto_historico",
                                 "perfil_cuidado_materno", "gestacao_alto_risco",
                                 "prenatal_adequado", "escolaridade_alta", "situacao_estavel"))


def neonatal_risk(spark: SparkSession, base: str) -> DataFrame:
    """Gestational-age, weight and Apgar bands and the neonatal risk level."""
    return _labels(spark, base, ("categoria_idade_gestacional", "categoria_peso",
                                 "categoria_apgar1", "categoria_apgar5", "nivel_risco_neonatal"))


def delivery_profile(spark: SparkSession, base: str) -> DataFrame:
    """Decoded delivery, plurality, labour onset and anomaly, with complexity and care quality."""
    return _labels(spark, base, ("modalidade_parto", "modalidade_gravidez",
                                 "modalidade_inicio_parto", "presenca_anomalia",
                                 "complexidade_parto", "qualidade_assistencial",
                                 "perfil_gestacao_completo"))


def clinical_flags(spark: SparkSession, base: str) -> DataFrame:
    """Seven never-NULL clinical booleans of every latest birth."""
    return _labels(spark, base, ("eh_cesareo", "eh_prematuro", "eh_baixo_peso", "apgar5_normal",
                                 "prenatal_adequado", "tem_anomalia", "gestacao_multipla"))


def robson_risk(spark: SparkSession, base: str) -> DataFrame:
    """Per Robson group (NULL included): births, caesareans and risk category."""
    latest = StoredLayers(spark, base).latest
    return (latest.groupBy("tprobson").agg(
        F.count(F.lit(1)).alias("nascimentos"),
        F.count(F.when(F.col("parto") == "2", 1)).alias("cesareas"))
        .withColumn("categoria_risco_robson", robson_risk_class(F.col("tprobson"))))


# --- dimensions and star --------------------------------------------------------------

def dim_time(spark: SparkSession, base: str) -> DataFrame:
    """Calendar dimension over the observed birth dates."""
    return D.dim_time(StoredLayers(spark, base).staged)


def state_profile(spark: SparkSession, base: str) -> DataFrame:
    """Region, development level, population size and coastline of each observed state."""
    return D.state_profile(StoredLayers(spark, base).staged)


def municipality_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Births, rank within the state, capital flag and urban class per municipality."""
    return D.municipality_ranking(StoredLayers(spark, base).staged)


def dim_geography(spark: SparkSession, base: str) -> DataFrame:
    """Geography dimension of residence municipalities with a dense key."""
    return D.dim_geography(StoredLayers(spark, base).staged)


def dim_mother(spark: SparkSession, base: str) -> DataFrame:
    """Mother-profile dimension with every maternal classification and a dense key."""
    return D.dim_mother(StoredLayers(spark, base).staged)


def dim_clinical(spark: SparkSession, base: str) -> DataFrame:
    """Clinical-profile dimension with every clinical classification and a dense key."""
    return D.dim_clinical(StoredLayers(spark, base).staged)


def star_births(spark: SparkSession, base: str) -> DataFrame:
    """Every fact birth with a residence code and all its dimension labels."""
    return StoredLayers(spark, base).star


# --- marts ----------------------------------------------------------------------------

def summary_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly summary of the star (births without a date form one group)."""
    return A.summary_by_month(StoredLayers(spark, base).star)


def summary_by_geography(spark: SparkSession, base: str) -> DataFrame:
    """Summary per state, region and capital flag with three global ranks."""
    return A.summary_by_geography(StoredLayers(spark, base).star)


def summary_by_demography(spark: SparkSession, base: str) -> DataFrame:
    """Summary per detailed age band, schooling level and vulnerability."""
    return A.summary_by_demography(StoredLayers(spark, base).star)


def summary_by_clinical(spark: SparkSession, base: str) -> DataFrame:
    """Summary per delivery mode, gestational band, weight band and neonatal risk."""
    return A.summary_by_clinical(StoredLayers(spark, base).star)


def social_inequality(spark: SparkSession, base: str) -> DataFrame:
    """Outcome fractions per region, race, schooling and vulnerability."""
    return A.social_inequality(StoredLayers(spark, base).dated_star)


def geographic_variation(spark: SparkSession, base: str) -> DataFrame:
    """Care and outcome rates per state, region, capital flag and development level."""
    return A.geographic_variation(StoredLayers(spark, base).dated_star)


def seasonal_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rates with change from the previous month row."""
    return A.seasonal_trend(StoredLayers(spark, base).dated_star)


def risk_factors(spark: SparkSession, base: str) -> DataFrame:
    """Outcome rates, population share and relative risk per risk-factor group."""
    return A.risk_factors(StoredLayers(spark, base).dated_star)


def state_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Care-quality rates graded against targets, with a 0-100 score, per state."""
    return A.state_scorecard(StoredLayers(spark, base).dated_star)


def robson_audit(spark: SparkSession, base: str) -> DataFrame:
    """Caesarean audit per Robson group with shares of all births and caesareans."""
    return A.robson_audit(StoredLayers(spark, base).dated_star)


def quality_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly care rates with the caesarean trend against the previous month row."""
    return A.quality_trend(StoredLayers(spark, base).dated_star)


def equity_gap(spark: SparkSession, base: str) -> DataFrame:
    """Care and outcome gaps of each vulnerability level to the low-vulnerability group."""
    return A.equity_gap(StoredLayers(spark, base).dated_star)


def summary_mart(spark: SparkSession, base: str) -> DataFrame:
    """The four summaries in one tagged table."""
    return A.summary_mart(StoredLayers(spark, base).star)


def epidemiology_mart(spark: SparkSession, base: str) -> DataFrame:
    """The four epidemiology sections in one tagged table."""
    return A.epidemiology_mart(StoredLayers(spark, base).dated_star)


def care_quality_mart(spark: SparkSession, base: str) -> DataFrame:
    """The four care-quality sections in one tagged table."""
    return A.care_quality_mart(StoredLayers(spark, base).dated_star)


# --- reports --------------------------------------------------------------------------

def _fact(spark: SparkSession, base: str) -> DataFrame:
    return StoredLayers(spark, base).fact


def state_options(spark: SparkSession, base: str) -> DataFrame:
    """States present in the fact, for a state selector."""
    return R.state_options(_fact(spark, base))


def slice_kpis(spark: SparkSession, base: str, *, uf: str | None = None,
               quarter: int | None = None) -> DataFrame:
    """Headline figures of all births, or of those of a state and quarter."""
    return R.slice_kpis(_fact(spark, base), uf, quarter)


def slice_by_month(spark: SparkSession, base: str, *, uf: str | None = None,
                   quarter: int | None = None) -> DataFrame:
    """Births per calendar month, years pooled; of a state and quarter if given."""
    return R.slice_by_month(_fact(spark, base), uf, quarter)


def slice_top_states(spark: SparkSession, base: str, *, uf: str | None = None,
                     quarter: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` states with most births, in a quarter if given."""
    return R.slice_top_states(_fact(spark, base), uf, quarter, k)


def slice_weight_mix(spark: SparkSession, base: str, *, uf: str | None = None,
                     quarter: int | None = None) -> DataFrame:
    """Births per dashboard weight band; of a state and quarter if given."""
    return R.slice_weight_mix(_fact(spark, base), uf, quarter)


def slice_age_mix(spark: SparkSession, base: str, *, uf: str | None = None,
                  quarter: int | None = None) -> DataFrame:
    """Births per dashboard maternal age band; of a state and quarter if given."""
    return R.slice_age_mix(_fact(spark, base), uf, quarter)


def dashboard_slice_cube(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of every state and quarter slice and their totals."""
    return R.dashboard_slice_cube(_fact(spark, base))


def top_states_weight(spark: SparkSession, base: str, *, k: int = 15) -> DataFrame:
    """The ``k`` states with most births and their mean weight."""
    return R.top_states_weight(_fact(spark, base), k)


def weight_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Births and share per weight band."""
    return R.weight_distribution(_fact(spark, base))


def seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Births and mean weight per calendar month with Portuguese month names."""
    return R.seasonality(_fact(spark, base))


def maternal_age_profile(spark: SparkSession, base: str) -> DataFrame:
    """Births, mean weight and low-weight rate per maternal age band."""
    return R.maternal_age_profile(_fact(spark, base))


def state_risk_map(spark: SparkSession, base: str) -> DataFrame:
    """Births, low-weight births and rate, and a risk tier per state."""
    return R.state_risk_map(_fact(spark, base))


def national_kpis(spark: SparkSession, base: str) -> DataFrame:
    """National headline figures."""
    return R.national_kpis(_fact(spark, base))


def regional_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Births, mean weight, low-weight rate and mean age per region."""
    return R.regional_comparison(_fact(spark, base))


def layer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the raw, staged and fact layers."""
    layers = StoredLayers(spark, base)
    return R.layer_row_counts(layers.raw, layers.staged, layers.fact)


def verification_summary(spark: SparkSession, base: str) -> DataFrame:
    """States covered, mean weight and mean age of the fact after a build."""
    return R.verification_summary(_fact(spark, base))


def verification_top_states(spark: SparkSession, base: str) -> DataFrame:
    """The five states with most births, reported beside the verification summary."""
    return R.slice_top_states(_fact(spark, base), k=5)


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten check rows and the summary row as one report."""
    layers = StoredLayers(spark, base)
    return V.data_quality_report(V.data_quality_checks(layers.staged, layers.fact))


def ingest_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Delivered lines set aside by ingestion, with file, line number and reason."""
    return RF.rejected_lines(RF.classify_lines(tables.read_registry_lines(spark, base)))


def weight_category_share(spark: SparkSession, base: str) -> DataFrame:
    """Births and share per stored weight category."""
    return R.weight_category_share(_fact(spark, base))


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile of the fact."""
    return R.dataset_profile(_fact(spark, base))


def dataset_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct facilities, municipalities and states of the fact."""
    return R.dataset_profile_approx(_fact(spark, base))


def state_national_share(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest states with their share of national births."""
    return R.state_national_share(_fact(spark, base))


def who_low_weight_check(spark: SparkSession, base: str) -> DataFrame:
    """Weight-category shares against the 10% WHO low-weight limit."""
    return R.who_low_weight_check(_fact(spark, base))


def monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Births per calendar month with change from the previous month row."""
    return R.monthly_growth(_fact(spark, base))


def maternal_age_share(spark: SparkSession, base: str) -> DataFrame:
    """Births, share, mean weight and low-weight rate per maternal age group."""
    return R.maternal_age_share(_fact(spark, base))


def management_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Low-weight, teenage and poor-prenatal rates, mean Apgar and a tier per state."""
    return R.management_indicators(_fact(spark, base))


def health_alerts(spark: SparkSession, base: str) -> DataFrame:
    """States whose low-weight or teenage rate exceeds mean plus two deviations."""
    return R.health_alerts(_fact(spark, base))


def birth_trends(spark: SparkSession, base: str) -> DataFrame:
    """Births per state and month with moving average, year-ago value and projection."""
    return R.birth_trends(_fact(spark, base))


# --- checks and monitoring ------------------------------------------------------------

def data_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    """The ten standard data-quality checks over staging and the fact."""
    layers = StoredLayers(spark, base)
    return V.data_quality_checks(layers.staged, layers.fact)


def data_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """The check summary; the full report (checks plus summary) is published as the
    ``testes_qualidade`` view."""
    layers = StoredLayers(spark, base)
    checks = V.data_quality_checks(layers.staged, layers.fact)
    sinks.materialize_view(V.data_quality_report(checks), "testes_qualidade")
    return V.data_quality_summary(checks)


def declared_column_tests(spark: SparkSession, base: str) -> DataFrame:
    """The declared tests of the extract's and the raw table's columns, with failures and results."""
    return column_tests.run_column_tests({
        "birth_extract": tables.read_birth_extract(spark, base), "birth_records": tables.read_birth_records(spark, base)})


def expect_unique_ids(spark: SparkSession, base: str) -> DataFrame:
    """Birth ids occurring more than once in staging or the fact."""
    layers = StoredLayers(spark, base)
    return V.expect_unique_ids(layers.staged, layers.fact)


def expect_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of the required columns of staging and the fact."""
    layers = StoredLayers(spark, base)
    return V.expect_not_null(layers.staged, layers.fact)


def expect_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Values outside each labelled column's accepted set."""
    layers = StoredLayers(spark, base)
    return V.expect_accepted_values(layers.staged, layers.fact)


def expect_range(spark: SparkSession, base: str) -> DataFrame:
    """Weights and ages outside their valid ranges in staging and the fact."""
    layers = StoredLayers(spark, base)
    return V.expect_range(layers.staged, layers.fact)


def weight_assertion(spark: SparkSession, base: str) -> DataFrame:
    """Staged births with a missing or implausible weight."""
    return V.weight_assertion(StoredLayers(spark, base).staged)


def regional_volume_assertion(spark: SparkSession, base: str) -> DataFrame:
    """Regions with fewer births than the minimum."""
    return V.regional_volume_assertion(_fact(spark, base))


def field_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Completeness of the key staged fields, graded."""
    return V.field_completeness(StoredLayers(spark, base).staged)


def integrity_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of fact births that reach the star, graded."""
    return V.integrity_rate(_fact(spark, base))


def outlier_rates(spark: SparkSession, base: str) -> DataFrame:
    """Outliers of age, weight and gestation among staged rows."""
    return V.outlier_rates(StoredLayers(spark, base).staged)


def table_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Rows, one distinct count and date range per built table."""
    layers = StoredLayers(spark, base)
    return M.table_profiles(layers.staged, layers.fact, *layers.counted_dimensions)


def coverage_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Total rows, states, months spanned and dimensions of a build."""
    layers = StoredLayers(spark, base)
    geo, mother, clinical = layers.counted_dimensions
    profiles = M.table_profiles(layers.staged, layers.fact, geo, mother, clinical)
    return M.coverage_metrics(profiles, layers.fact, geo)


def monitoring_metrics_mart(spark: SparkSession, base: str) -> DataFrame:
    """All monitoring metrics in one tagged table."""
    layers = StoredLayers(spark, base)
    return M.monitoring_metrics_mart(layers.staged, layers.fact, *layers.counted_dimensions)


# --- surveillance ---------------------------------------------------------------------

def anomaly_clusters(spark: SparkSession, base: str) -> DataFrame:
    """States and months with more congenital anomalies of one kind than the national rate explains."""
    return surveillance.anomaly_clusters(S.latest_with_raw(tables.read_birth_records(spark, base), F.col("codanomal")))


def facility_caesarean_review(spark: SparkSession, base: str) -> DataFrame:
    """Caesareans of each facility against what its mix of Robson groups leads one to expect."""
    return surveillance.facility_caesarean_review(StoredLayers(spark, base).fact)


def low_weight_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Every birth's predicted risk of low weight, by a model that was not trained on it.

    A model trained on all births is stored beside the fact for new births.
    """
    layers = StoredLayers(spark, base)
    risk_model.store_model(layers.fact, f"{warehouse_dir(spark)}/modelo_baixo_peso_{layers.signature}/{uuid.uuid4().hex}")
    return risk_model.score_held_out(layers.fact).drop("label")


def near_duplicate_births(spark: SparkSession, base: str) -> DataFrame:
    """Ids that share their birth with another id, in the registry and the registry offices' records.

    The latest records of both, every birth once, are written as table ``nascimentos_unicos``.
    """
    raw = tables.read_birth_records(spark, base).unionByName(tables.read_office_records(spark, base))
    source = _source_id(base)
    births = sinks.materialize_table(S.latest_with_raw(raw, F.trim("horanasc").alias("horanasc")), f"nascimentos_todos_{source}")
    members = linkage.linked_births(linkage.duplicate_links(births), lambda links: sinks.materialize_table(links, f"ligacoes_{source}"))
    sinks.materialize_table(linkage.births_counted_once(births, members), f"nascimentos_unicos_{source}")
    return members


# --- whole builds ---------------------------------------------------------------------

def star_schema_build(spark: SparkSession, base: str) -> DataFrame:
    """Dimensions with dense keys, written, and the keyed fact."""
    return builds.star_schema_build(spark, base)


def keyed_fact(spark: SparkSession, base: str, *, author: str = "natalis") -> DataFrame:
    """The fact with its four dimension keys, from written dimensions that name their ``author``."""
    return builds.star_schema_build(spark, base, author=author)


def full_build(spark: SparkSession, base: str) -> DataFrame:
    """The whole warehouse build; one row per written table with its row count."""
    return builds.full_build(spark, base)


def incremental_fact_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Fact built from the earlier half of the deliveries, then merged with the rest."""
    return incremental.incremental_fact_refresh(spark, base)


def registry_ingest_restartable(spark: SparkSession, base: str) -> DataFrame:
    """Batch-by-batch, resumable ingestion of the delivered files into a raw table
    under the warehouse directory. A source has one target, so files that arrive
    later add only their own rows."""
    return restartable.ingest_in_batches(
        spark, tables.read_registry_lines(spark, base), _raw_target(spark, base), files_per_batch=200).drop("loaded_at")


def _source_id(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def fact_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The birth fact from a folder of delivered ``;``-delimited files.

    Files that earlier runs have loaded are not loaded again; new ones add their
    rows to the folder's raw table. The fact is then rebuilt from that table.
    """
    source = _source_id(folder)
    raw = restartable.ingest_in_batches(
        spark, RF.read_delivered_files(spark, folder), f"{warehouse_dir(spark)}/registry_raw_{source}")
    latest = sinks.materialize_table(S.latest_record_per_id(raw), f"stg_sinasc_ultimo_{source}")
    fact = FT.fact_births(latest, store=lambda baseline: sinks.materialize_table(baseline, f"municipio_metricas_{source}"))
    return sinks.clustered_write(fact, f"fct_nascimentos_{source}")
