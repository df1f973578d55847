"""DataFrame transformations for pricing, reporting, audits and analyses."""
