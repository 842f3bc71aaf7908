import sys

from tiffin.cli import main

sys.exit(main())
