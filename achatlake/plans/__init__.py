"""The customer and purchase plans: silver cleaning, star schema, metrics,
freshness, and the layer jobs that store them."""
