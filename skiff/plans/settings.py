"""Settings shared by the ready-made jobs.

``IMAGE_ROOT`` is the listing root of the labelled image table: sample paths are
``<IMAGE_ROOT><split>/<class>/<file>``. The reproducibility seed, worker count and batch
size follow the data loader's defaults.
"""

IMAGE_ROOT = "s3a://vision-stage-22/tenclass/"
SEED = 42
WORLD_SIZE = 4
BATCH_SIZE = 32
PHOTO_ROOT = "s3a://field-photos-12/albums/"
#: Share of photos without a split that go to validation.
VAL_SHARE = 0.2
