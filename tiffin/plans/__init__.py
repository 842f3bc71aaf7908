"""Jobs: each reads the source tables under a tables folder and returns
its result as a DataFrame. Jobs that maintain tables write them under the
session's shared checkpoint folder and return what they wrote."""
