"""Small made-up registry tables for tests: a listing of shards and their records."""

from __future__ import annotations

import datetime

from regspan.sources.tables import REGISTRY_COLUMNS, REGISTRY_ROWS_SCHEMA, SHARD_FILES_SCHEMA


def tables(spark, months: dict[str, list[tuple[str, str, str | None]]], skip_folder: str | None = None):
    """``months`` maps a month to records (14-digit id, principal code, secondary list).

    Every month gets one shard; ``skip_folder`` adds a folder with no shard at all.
    """
    recs, files = [], []
    for m, rows in months.items():
        shard = f"{m}/Estabelecimentos0.zip"
        y, mo = map(int, m.split("-"))
        files.append((shard, m, "Estabelecimentos0.zip", 100, datetime.datetime(y, mo, 10),
                      ["DATA.ESTABELE"]))
        for i, (cnpj, main, rest) in enumerate(rows, start=1):
            vals = {c: None for c in REGISTRY_COLUMNS}
            vals.update(cnpj_basico=cnpj[:8], cnpj_ordem=cnpj[8:12], cnpj_dv=cnpj[12:],
                        cnae_fiscal_principal=main, cnae_fiscal_secundaria=rest)
            recs.append((m, shard, i, *[vals[c] for c in REGISTRY_COLUMNS]))
    if skip_folder:
        files.append((f"{skip_folder}/Socios1.zip", skip_folder, "Socios1.zip", 1,
                      datetime.datetime(2000, 1, 1), ["S.CSV"]))
    return (spark.createDataFrame(recs, REGISTRY_ROWS_SCHEMA),
            spark.createDataFrame(files, SHARD_FILES_SCHEMA))


A, B, C = "11111111000111", "22222222000122", "33333333000133"

# Pair (A, 1111111) leaves in 2020-03 and returns in 2020-05; 2020-04 has no dump.
HISTORY = {
    "2020-01": [(A, "1111111", "2222222"), (B, "3333333", None)],
    "2020-02": [(A, "1111111", "2222222"), (B, "3333333", "4444444")],
    "2020-03": [(A, "2222222", None), (B, "3333333", None)],
    "2020-05": [(A, "1111111", "2222222"), (B, "3333333", None), (C, "5555555", None)],
    "2020-06": [(A, "1111111", None), (C, "5555555", None)],
}
