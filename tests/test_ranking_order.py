"""Rankings come in the order that their checking SQL states, not only with the same rows."""

import pytest

from contrail.plans import flight_reports as fr
from contrail.plans import flight_reports_sql as frs
from helpers import duck, norm

RANKINGS = {
    "delays": (fr.carrier_delay_ranking, frs.CARRIER_DELAY_RANKING_SQL),
    "most delayed": (fr.top_delay_carriers, frs.TOP_DELAY_CARRIERS_SQL),
    "cancellations": (fr.carrier_cancellation_ranking, frs.CARRIER_CANCELLATION_RANKING_SQL),
    "diversions": (fr.carrier_diversion_ranking, frs.CARRIER_DIVERSION_RANKING_SQL),
    "routes": (fr.route_disruption_ranking, frs.ROUTE_DISRUPTION_RANKING_SQL),
    "origins": (fr.origin_value_counts, frs.ORIGIN_VALUE_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(RANKINGS))
def test_order(spark, small, name):
    query, sql = RANKINGS[name]
    got = [tuple(map(norm, r)) for r in query(spark, small).collect()]
    assert got == [tuple(map(norm, r)) for r in duck(small).sql(sql).fetchall()]
