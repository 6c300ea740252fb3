"""Airport graph analysis: PageRank, strongly connected components, shortest paths and community detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromart.functions.numbers import coalesce_zero
from aeromart.operators.aggregates import most_frequent
from aeromart.operators.communities import find_communities
from aeromart.operators.graphs import page_rank, shortest_paths, strong_components
from aeromart.operators.joins import join_lookup
from aeromart.plans.facts import (
    DELAYS,
    ROLES,
    ROUTE,
    get_loaded_flights,
    read_loaded_flights,
)
from aeromart.sources.inputs import FlightInputs
from aeromart.sources.scratch import materialize

_ROUTE_TO_EDGE_COLUMNS = dict(zip(ROUTE, ("source", "target")))


def build_route_edges(flights: DataFrame) -> DataFrame:
    """Build one edge per directed route, weighted by flight count."""
    return (
        flights.groupBy(*ROUTE)
        .agg(F.count("*").alias("weight"))
        .withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS)
    )


def rank_airports(flights: DataFrame) -> DataFrame:
    """Compute PageRank for each airport with flights, weighting routes by flight count."""
    return page_rank(build_route_edges(flights)).withColumnRenamed("node", "iata_code")


def find_airport_components(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Label every airport in ``airports`` with its strongly connected ``component`` and that component's size."""
    components = strong_components(build_route_edges(flights))
    labelled = join_lookup(
        airports.select("iata_code"),
        "iata_code",
        components,
        "node",
        {"component": "component"},
    )
    members = labelled.withColumn("component", F.coalesce("component", "iata_code"))
    return members.withColumn(
        "component_size", F.count("*").over(Window.partitionBy("component"))
    )


def find_shortest_routes(flights: DataFrame) -> DataFrame:
    """Find the fewest legs and fewest miles between airports. A route's length is its most frequent distance."""
    distances = (
        flights.filter(F.col("distance") > 0).groupBy(*ROUTE, "distance").count()
    )
    length = most_frequent("distance", "count").cast("bigint")
    routes = distances.groupBy(*ROUTE).agg(
        F.lit(1).alias("min_legs"), length.alias("min_miles")
    )
    paths = shortest_paths(
        routes.withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS), ["min_legs", "min_miles"]
    )
    return paths.withColumnsRenamed(
        {edge_col: route_col for route_col, edge_col in _ROUTE_TO_EDGE_COLUMNS.items()}
    )


def detect_traffic_regions(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Assign each airport a ``region``, labelled by its busiest airport; unused airports form singleton regions.

    ``regional_share`` is the fraction of the airport's ``departures`` that stay in the region.
    """
    routes, regions = _build_routes_and_regions(flights)
    regional_flights = F.when(
        F.col("origin_region") == F.col("destination_region"), F.col("weight")
    ).otherwise(0)
    departures = routes.groupBy(F.col("origin_airport").alias("iata_code")).agg(
        F.sum("weight").alias("departures"),
        (F.sum(regional_flights) / F.sum("weight")).alias("regional_share"),
        (F.sum("departure_delay") / F.sum("weight")).alias("average_departure_delay"),
    )
    labelled = join_lookup(
        airports.select("iata_code"),
        "iata_code",
        regions,
        "node",
        {"region": "community"},
    )
    members = labelled.withColumn("region", F.coalesce("region", "iata_code"))
    with_sizes = members.withColumn(
        "region_size", F.count("*").over(Window.partitionBy("region"))
    )
    return with_sizes.join(departures, "iata_code", "left").withColumn(
        "departures", coalesce_zero("departures")
    )


def aggregate_delay_by_region_pair(flights: DataFrame) -> DataFrame:
    """Compute flight counts and mean delays within and between the regions from :func:`detect_traffic_regions`."""
    routes, _ = _build_routes_and_regions(flights)
    means = [
        (F.sum(delay) / F.sum("weight")).alias(f"average_{delay}") for delay in DELAYS
    ]
    return routes.groupBy("origin_region", "destination_region").agg(
        F.sum("weight").alias("flights"), *means
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by their PageRank in the route network."""
    return rank_airports(read_loaded_flights(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route network's strongly connected components to identify disconnected and unused airports."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return find_airport_components(get_loaded_flights(inputs), inputs.airports)


def shortest_route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths over the routes flown, by leg count and by miles."""
    return find_shortest_routes(read_loaded_flights(spark, data_dir))


def route_network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into regions using traffic-weighted community detection."""
    inputs = FlightInputs.from_folder(spark, data_dir)
    return detect_traffic_regions(get_loaded_flights(inputs), inputs.airports)


def regional_delay_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and delay within and between the regions of the route network."""
    return aggregate_delay_by_region_pair(read_loaded_flights(spark, data_dir))


def _build_routes_and_regions(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    totals = [
        F.count("*").alias("weight"),
        *(F.sum(delay).alias(delay) for delay in DELAYS),
    ]
    routes = materialize(flights.groupBy(*ROUTE).agg(*totals))
    regions = find_communities(routes.withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS))
    for role in ROLES:
        routes = join_lookup(
            routes, f"{role}_airport", regions, "node", {f"{role}_region": "community"}
        )
    return routes, regions
