"""Operators from DataFrames to DataFrames.

Points have a unique `point_id` and usable coordinates `x` and `y`. Items have a unique arrival number `seq`
and a non-null `item`. Where an operator takes `by`, each group of rows with equal, non-null values in those
columns is treated on its own. Such an operator also accepts columns as its distance or limit, as long as they
are computed from the `by` columns.

Operators that list points carry further columns along, unless they share a name with a working column such as `i`,
`j`, `size` or `weight`. Many run small jobs when they are called, to measure the data before choosing a strategy.
"""
