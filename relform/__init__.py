"""relform: normalise wide delivery-order feeds into a relational model with Spark.

The package reads Parquet drop files of delivery orders, builds nine keyed tables
(users, drivers, addresses, categories, stores, items, orders, order items and
deliveries) with order-aware deduplication, dictionary ids and upserts, audits their
primary, unique and foreign keys, and publishes them as Parquet snapshots or into a
relational database over JDBC.
"""
