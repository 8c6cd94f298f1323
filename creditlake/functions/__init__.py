"""Column expressions: pure functions from Columns to a Column.

They run inside whole-stage code generation; none is a Python UDF. Every
cast, division and date parse uses the ``try_`` form, so results are the same
with ANSI mode on or off.
"""
