"""Reproducible synthetic tables of any size, and anomaly injection for any orders table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    map_from_arrays,
    map_keys,
    when,
)

from tierlake.functions.dates import checked_date, days_before
from tierlake.functions.draws import RandomDraws
from tierlake.functions.money import round_money

# State codes for generated customers.
STATES = ("SC", "SP", "DF", "RS", "CE", "MG", "PR", "BA", "PE", "RJ", "GO")

# Names for generated products, by category.
PRODUCT_NAMES = {
    "Eletronicos": ("Televisao", "Smartphone", "Monitor"),
    "Moveis": ("Sofa", "Mesa", "Cadeira"),
    "Acessorios": ("Relogio", "Mochila", "Smartwatch"),
    "Informatica": ("Notebook", "Teclado", "Mouse"),
    "Livros": ("Livro",),
    "Eletrodomesticos": ("Geladeira", "Fogao", "Microondas"),
    "Cozinha": ("Cafeteira", "Panela"),
    "Vestuario": ("Tenis", "Camisa"),
}

# Inclusive value ranges and default anomaly rates.
PRICE_RANGE = (40, 9200)
QUANTITY_RANGE = (1, 10)
ORDER_AGE_DAYS_RANGE = (0, 180)
ORPHAN_OFFSET_RANGE = (1, 9999)
BAD_QUANTITY_RATE = 0.05
ORPHAN_KEY_RATE = 0.08

# Word lists for generating customer and city names.
_GIVEN_NAMES = (
    "Alícia Bento Caetano Dalva Edite Fausto Glória Heitor Inês Joaquim Kátia Lázaro Maitê Nuno "
    "Otávio Pérola Quirino Rute Sílvio Tânia Ulisses Vitória Xavier Zélia"
).split()
_FAMILY_NAMES = (
    "Amaral Brandão Coutinho Dourado Esteves Falcão Gouveia Homem Infante Jardim Leitão Macedo "
    "Nóbrega Ornelas Paixão Quental Rebelo Simões Tavares Uchôa Valadão Xisto Zagalo"
).split()
_CITY_PREFIXES = "Campo Lago Monte Porto Recanto Ribeirão Rio Sítio Vale".split()
_CITY_ADJECTIVES = (
    "Alegre Alto Azul Belo Claro Dourado Fundo Largo Novo Sereno Verde".split()
)
_CITY_SUFFIXES = ("do Norte", "do Sul", "do Leste", "do Oeste", "da Serra", "do Mar")

_ROWS_PER_TASK = 2_000_000


def _generate_ids(spark: SparkSession, num_rows: int, key: str) -> DataFrame:
    if num_rows < 0:
        raise ValueError(f"Cannot generate {num_rows} rows")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-num_rows // _ROWS_PER_TASK)
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(key)


def generate_customers(spark: SparkSession, num_rows: int, seed: int = 0) -> DataFrame:
    """Generate customers with IDs 1 to `num_rows`. Name, city and state are sampled independently."""
    rng = RandomDraws(seed, ["customer_id"])
    name_parts = [
        rng.pick("given name", _GIVEN_NAMES),
        rng.pick("middle name", _FAMILY_NAMES),
        rng.pick("family name", _FAMILY_NAMES),
    ]
    city_parts = [
        rng.pick("place", _CITY_PREFIXES),
        rng.pick("trait", _CITY_ADJECTIVES),
        rng.pick("at", _CITY_SUFFIXES),
    ]
    return _generate_ids(spark, num_rows, "customer_id").select(
        "customer_id",
        concat_ws(" ", *name_parts).alias("name"),
        concat_ws(" ", *city_parts).alias("city"),
        rng.pick("state", STATES).alias("state"),
    )


def generate_products(spark: SparkSession, num_rows: int, seed: int = 0) -> DataFrame:
    """Generate products with IDs 1 to `num_rows`. Categories are equally likely regardless of size."""
    rng = RandomDraws(seed, ["product_id"])
    names_by_category = map_from_arrays(
        lit(list(PRODUCT_NAMES)), lit([list(names) for names in PRODUCT_NAMES.values()])
    )
    category = rng.pick("category", map_keys(names_by_category))
    return _generate_ids(spark, num_rows, "product_id").select(
        "product_id",
        rng.pick("product name", names_by_category[category]).alias("name"),
        category.alias("category"),
        round_money(rng.uniform("price", *PRICE_RANGE)).alias("price"),
    )


def generate_orders(
    spark: SparkSession,
    num_rows: int,
    num_customers: int,
    num_products: int,
    date: str,
    seed: int = 0,
) -> DataFrame:
    """Generate valid orders with IDs 1 to `num_rows`, placed on `date` or up to 180 days earlier."""
    rng = RandomDraws(seed, ["order_id"])
    age_days = rng.integer("age", *ORDER_AGE_DAYS_RANGE).cast("int")
    return _generate_ids(spark, num_rows, "order_id").select(
        "order_id",
        rng.integer("customer", 1, num_customers).alias("customer_id"),
        rng.integer("product", 1, num_products).alias("product_id"),
        rng.integer("quantity", *QUANTITY_RANGE).alias("quantity"),
        days_before(lit(checked_date(date)), age_days).alias("order_date"),
    )


def inject_bad_quantity(
    orders_df: DataFrame,
    rate: float = BAD_QUANTITY_RATE,
    seed: int = 0,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Add `injected` and `new_quantity`, a random negative value in a fraction `rate` of the rows.

    Rows with equal values in the `identity` columns (all by default) get the same random draws.
    """
    rng = RandomDraws(seed, identity or orders_df.columns)
    negative_quantity = -rng.integer("bad quantity", *QUANTITY_RANGE)
    return orders_df.withColumn("injected", rng.chance("spoil", rate)).withColumn(
        "new_quantity",
        when(col("injected"), negative_quantity).otherwise(col("quantity")),
    )


def inject_orphan_key(
    orders_df: DataFrame,
    max_customer_id: int,
    max_product_id: int,
    rate: float = ORPHAN_KEY_RATE,
    seed: int = 0,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """In a fraction `rate` of the rows, set exactly one foreign key above its dimension's max ID.

    Adds `injected` (customer, product or none), `new_customer_id` and `new_product_id`.
    """
    rng = RandomDraws(seed, identity or orders_df.columns)
    target_dimension = when(
        rng.chance("orphan", rate), rng.pick("side", ["customer", "product"])
    )
    offset = rng.integer("orphan offset", *ORPHAN_OFFSET_RANGE)
    new_keys = {
        f"new_{name}_id": when(col("injected") == name, offset + max_id).otherwise(
            col(f"{name}_id")
        )
        for name, max_id in (("customer", max_customer_id), ("product", max_product_id))
    }
    return orders_df.withColumn(
        "injected", target_dimension.otherwise("none")
    ).withColumns(new_keys)


def inject_anomalies(
    orders_df: DataFrame,
    max_customer_id: int,
    max_product_id: int,
    identity: Sequence[str],
    quantity_rate: float = BAD_QUANTITY_RATE,
    key_rate: float = ORPHAN_KEY_RATE,
    seed: int = 0,
) -> DataFrame:
    """Inject both anomaly types independently, flagged in `injected_quantity` and `injected_key`."""
    bad_quantity_df = inject_bad_quantity(orders_df, quantity_rate, seed, identity)
    bad_quantity_df = bad_quantity_df.withColumnRenamed("injected", "injected_quantity")
    injected_df = inject_orphan_key(
        bad_quantity_df, max_customer_id, max_product_id, key_rate, seed, identity
    )
    updated_cols = {
        name: col(f"new_{name}") for name in ("customer_id", "product_id", "quantity")
    }
    return injected_df.withColumns(updated_cols).select(
        *orders_df.columns,
        "injected_quantity",
        (col("injected") != "none").alias("injected_key"),
    )


def count_anomalies(injected_df: DataFrame) -> DataFrame:
    """Return a single row with the total order count and the count of each anomaly type."""
    anomaly_counts = [
        count_if(name).alias(name) for name in ("injected_quantity", "injected_key")
    ]
    return injected_df.agg(count("*").alias("orders"), *anomaly_counts)


def get_max_id(df: DataFrame, key: str) -> int:
    return df.agg(F.max(key)).first()[0] or 0
