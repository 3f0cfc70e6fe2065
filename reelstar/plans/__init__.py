"""Plans over the rental schema: star builds, checks, reports, dashboard views, loads."""
