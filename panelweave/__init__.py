"""Build, validate, publish and analyse a rotating household panel on Spark."""

__version__ = "0.1.0"
