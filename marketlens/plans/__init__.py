"""Named jobs: staging models, marts, reports, analyses, rules and layer builds."""
