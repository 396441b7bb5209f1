"""Flight and weather stages, reports and model runs composed from the operators."""
