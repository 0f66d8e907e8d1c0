"""Operations for preparing text corpora to train language models.

Each module holds one operation over DataFrames; ``queries`` applies them to a
folder of tables. Nothing else in the library depends on this subpackage.
"""
