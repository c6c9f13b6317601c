"""Run a staylens job from the command line; see :mod:`staylens.cli`."""

from staylens.cli import main

if __name__ == "__main__":
    main()
