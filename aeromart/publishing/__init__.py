"""Publish the star schema to consumers through a relational database, a denormalized export and ad hoc SQL."""
