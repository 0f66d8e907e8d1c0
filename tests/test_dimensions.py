"""Dimensions: dense keys, natural-key uniqueness and key attachment."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from natalis.operators import dimensions as D
from natalis.operators.star import attach_dimension_keys
from natalis.operators.windows import dense_key
from natalis.plans.layers import StoredLayers


def test_bucketed_dense_key_equals_global_numbering(spark):
    rows = [(a, b, c) for a in (None, 1, 2, 3) for b in ("x", None, "y") for c in range(5)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(7)
    order = ["a", "b", "c"]
    want = df.withColumn("k", F.row_number().over(
        Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])))
    got = dense_key(df, order, "k", bucket_cols=["a"])
    key = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in order]
    a = {tuple(r[:-1]): r[-1] for r in want.select(*key, "k").collect()}
    b = {tuple(r[:-1]): r[-1] for r in got.select(*key, "k").collect()}
    assert a == b and sorted(b.values()) == list(range(1, len(rows) + 1))


def test_dimension_keys_are_dense_and_unique(spark, odd_dir):
    staged = StoredLayers(spark, odd_dir).staged
    for dim, key, natural in (
            (D.dim_time(staged), "sk_tempo", ["data_nascimento"]),
            (D.dim_geography(staged), "sk_geografia", ["codmunres", "munres", "uf"]),
            (D.dim_mother(staged), "sk_demografia", list(D.MOTHER_KEY)),
            (D.dim_clinical(staged), "sk_medico", list(D.CLINICAL_KEY.values()))):
        n = dim.count()
        stats = dim.agg(F.min(key), F.max(key), F.count_distinct(key)).first()
        assert tuple(stats) == (1, n, n)
        assert dim.select(*natural).distinct().count() == n


def test_keys_attach_without_adding_rows(spark, odd_dir):
    layers = StoredLayers(spark, odd_dir)
    staged, fact = layers.staged, layers.fact
    keyed = attach_dimension_keys(fact, D.dim_geography(staged), D.dim_mother(staged),
                                  D.dim_clinical(staged), D.dim_time(staged))
    assert keyed.count() == fact.count()
    assert keyed.where(F.col("sk_medico").isNull() | F.col("sk_demografia").isNull()).count() == 0
    missing_geo = keyed.where(F.col("sk_geografia").isNull()).count()
    assert missing_geo == fact.where(F.col("codmunres").isNull()).count()


def test_municipality_rank_counts_births_per_code(spark):
    # Made-up staged rows: one code spelled two ways, and seven ranked towns.
    rows = [("1", "A", "SP")] * 3 + [("1", "A ", "SP")] + [(str(i), f"T{i}", "SP")
                                                             for i in range(2, 9) for _ in range(i)]
    staged = spark.createDataFrame(rows, "codmunres string, munres string, uf string")
    got = {(r["codmunres"], r["munres"]): r for r in D.municipality_ranking(staged).collect()}
    assert got[("1", "A")]["nascimentos"] == 4 and got[("1", "A ")]["nascimentos"] == 4
    assert got[("2", "T2")]["classificacao_urbana"] == "Interior"
    assert got[("8", "T8")]["ranking_estado"] == 1


def test_join_free_star_equals_dimension_joins(spark, odd_dir):
    from natalis.operators.star import star_join
    layers = StoredLayers(spark, odd_dir)
    staged, fact = layers.staged, layers.fact
    geo, mother, clinical = D.dim_geography(staged), D.dim_mother(staged), D.dim_clinical(staged)
    keyed = attach_dimension_keys(fact, geo, mother, clinical)
    joined = star_join(keyed, geo, mother, clinical)
    labels = ["vulnerabilidade_social", "nivel_escolaridade", "faixa_etaria_detalhada",
              "nivel_risco_neonatal", "complexidade_parto", "categoria_peso", "eh_capital", "regiao"]
    a = sorted(tuple(r) for r in joined.select("id_nascimento", *labels).collect())
    b = sorted(tuple(r) for r in layers.star.select("id_nascimento", *labels).collect())
    assert a == b
