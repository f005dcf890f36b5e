"""Whole jobs. ``jobs`` runs the pipeline between explicit paths; the other
modules answer one report each over a folder of tables, with the DuckDB SQL
that states each exact answer kept beside them in ``*_sql`` modules."""
