"""Graph analytics and machine learning models. Data stays distributed; the driver collects only model parameters."""
