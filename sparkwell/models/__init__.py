"""Model fitting and scoring: ALS matrix factorisation and Bernoulli naive
Bayes sentiment, both trained and applied as Spark jobs."""
