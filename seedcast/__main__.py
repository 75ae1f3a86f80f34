from seedcast.cli import main

main()
