"""Default settings for the models and reports."""

# Seed for all random initialisation, and the length of every ranked list.
SEED = 42
TOP_K = 10

# Train/test split.
SPLIT_SEED = 12345
TRAIN_FRACTION = 0.8

# Matrix factorisation. Weak regularisation fits the observed ratings closely; strong
# regularisation gives factors that cluster and generalise better.
RANK = 50
ALS_ITERATIONS = 10
WEAK_REG = 0.01
STRONG_REG = 0.1

# K-means, including the candidate cluster counts for a parameter sweep.
N_CLUSTERS = 10
KMEANS_ITERATIONS = 50
CLUSTER_COUNTS = (2, 3, 5, 10, 20)

# Neural rating classifier. Class n corresponds to a rating of n.
N_CLASSES = 6
HIDDEN_LAYERS = (32, 10, 10)
EPOCHS = 20
BATCH_SIZE = 32
EXAMPLES_PER_BLOCK = 8000

# Default scoring request, used when a job is given none.
SAMPLE_USER = 100
SAMPLE_BOOK = 3753
