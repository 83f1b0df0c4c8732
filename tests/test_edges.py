"""Values that once stopped a job or left it without an answer."""
from fleetpulse.plans.catalog import build_compliance
from fleetpulse.plans.common import load


def test_patch_policy_stops_at_the_first_service_pack(spark, sf_dir):
    known = {r.build for r in build_compliance(spark, sf_dir).collect() if r.target_build}

    def targets(policy):
        return {r.build: r.target_build for r in build_compliance(spark, sf_dir, max_behind=policy).collect()}

    assert all(targets((9, 0))[b] for b in known)
    assert targets(9).keys() == targets((9, 0)).keys()
    catalog = {r.build: r for r in load(spark, sf_dir, "build_catalog").collect()}
    assert all(catalog[t].service_pack for b, t in targets(0).items() if b in known)
    # Far behind is the first update of the newest service pack, not the build that starts it.
    first = {t for b, t in targets((0, 99)).items() if b in known and targets((0, 0))[b] != targets(0)[b]}
    assert first and all(catalog[t].cumulative_update for t in first)
