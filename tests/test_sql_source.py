"""Parameterised SQL over DataFrames."""

import os

from support import data_root

from procura.plans import contract_jobs
from procura.sources.sql import preview, run_sql


def test_parameter_markers_filter_one_product(spark):
    base = os.path.join(data_root(), "sf0.01")
    facts = contract_jobs.contract_date_facts(spark, base)
    name = facts.where("spgz_name is not null").first().spgz_name
    out = run_sql(
        spark,
        "SELECT spgz_name, count(*) AS n FROM {facts} WHERE spgz_name = :product GROUP BY spgz_name",
        {"facts": facts},
        product=name,
    ).collect()
    assert [(r.spgz_name, r.n) for r in out] == [(name, facts.where(facts.spgz_name == name).count())]
    assert preview(facts, 3).count() == 3
