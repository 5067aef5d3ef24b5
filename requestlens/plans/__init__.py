"""Jobs: the operators composed into runnable analyses over a folder of tables.

Each public function taking ``(spark, folder)`` reads the request tables of
that folder and returns one result DataFrame.
"""
