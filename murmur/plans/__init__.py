"""Composite jobs and reports over a folder of workspace tables.

Every report is a function ``(spark, root) -> DataFrame`` where ``root`` is
the folder holding the workspace tables; it builds a lazy plan and returns it.
Jobs that write tables take the output folder as an argument; their
``(spark, root)`` forms write under the session's shared folder and return
the written table read back.
"""
