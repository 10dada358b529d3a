"""Shared constants and default settings for the study."""

# Log keys: an experiment has multiple runs, each run is repeated over bootstraps, and each bootstrap is one training.
RUN_KEY = ("model_name", "run_num")
TRAINING_KEY = (*RUN_KEY, "boot_num")
EPOCH_KEY = (*TRAINING_KEY, "epoch")
PHASE_KEY = (*EPOCH_KEY, "phase")
BATCH_KEY = (*PHASE_KEY, "batch_num")

# Row IDs overlap between the two manifests, so the key also includes the class label.
MANIFEST_ROW_KEY = ("label", "row_id")

SPLIT_COLUMN = "assigned_split"
SPLITS = ("train", "val", "test")
TUNING_SPLITS = ("train", "val")
METRICS = ("loss", "acc", "auc", "prec", "rec", "f1")

ALL_FEATURES = ("tissueden", "view_position", "ethnicity", "race")
MATCHING_FEATURES = ("tissueden", "view_position", "race")
EXAM_FEATURES = ("tissueden", "ethnicity", "race")

STORE_ROOT = "/mnt/store/study"
IMAGE_BASE = f"{STORE_ROOT}/data/images/set_a"
MASK_KEY = "0_0"

STUDY_SEED = 87231
MATCHING_SEED = 13
CASE_PROPORTION = 0.7
N_BOOTSTRAPS = 5
N_RANDOM_RUNS = 5
N_GUIDED_RUNS = 10
N_EPOCHS = 20
BATCH_SIZE = 24
LEARNING_RATE_RANGE = (0.00001, 0.01)
VECTOR_SIZE = 16

# Number of tasks per mini-batch training. Each task runs its share of an epoch's steps sequentially.
N_WORKERS = 8
